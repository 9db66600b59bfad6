"""Where jobs keep written tables and streaming progress.

Both must live on storage every executor and every restart can see. The
checkpoint root comes from the session's ``spark.checkpoint.dir``; written
tables go under ``spark.sql.warehouse.dir``, the session's home for managed
tables. Only when no checkpoint directory is configured (a local session, as
in tests) is one set, under the warehouse directory.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get(WAREHOUSE_CONF).rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set under the warehouse if unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    context = _context(spark)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        configured = f"{warehouse_root(spark)}/_checkpoints"
        if context is not None:
            context.setCheckpointDir(configured)
    return configured.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether ``pattern``, a path or a glob, names anything."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return found is not None and len(found) > 0


def location_tag(location: str) -> str:
    """Short stable tag naming the inputs a stream job follows."""
    return hashlib.sha1(location.rstrip("/").encode("utf-8")).hexdigest()[:10]
