"""Run one job from the command line, for spark-submit or python -m.

    python -m storeroom customers_mart s3://shop/raw --output s3://shop/marts/customers
    python -m storeroom data_checks /data/raw --as-of 2025-01-15 --show

The job's result is written as Parquet to ``--output`` (replacing what is
there), or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from storeroom.plans import jobs

JOBS = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storeroom", description="Run one storeroom job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--as-of", help="reporting date YYYY-MM-DD, or 'today' (the default)")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="write the result here as Parquet, replacing it")
    target.add_argument("--show", action="store_true", help="print the result instead")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"storeroom-{args.job}").getOrCreate()
    job = JOBS[args.job]
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no reporting date")
        kwargs["as_of"] = None if args.as_of == "today" else args.as_of
    result = job(spark, args.data_dir, **kwargs)
    if args.show:
        result.show(50, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
