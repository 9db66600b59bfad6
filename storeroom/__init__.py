"""storeroom: e-commerce staging, marts and data checks on Apache Spark.

Raw customer, order, delivery, survey and payment tables are cleaned by the
staging models (:mod:`storeroom.plans.staging`), combined into an orders mart
and a customers mart (:mod:`storeroom.plans.marts`) and guarded by declared
data checks (:mod:`storeroom.plans.quality`). :mod:`storeroom.plans.jobs`
holds the runnable jobs; :mod:`storeroom.streaming` the continuous versions.
"""

__version__ = "0.1.0"
