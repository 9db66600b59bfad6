"""Small helpers that the corpus operators share."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storeroom.sources.locations import checkpoint_root

# Lower-cases A-Z in UTF-8 text and leaves every other byte alone.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df`` where the batch lies."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (function(batch) for batch in batches if batch.num_rows)

    return df.mapInArrow(run, schema)


def utf8_values(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once per Python worker and found again by its later tasks.

    Functions sent to executors bring new globals with every task, so the object
    is kept in a module that lives as long as the worker.
    """
    kept = vars(sys.modules.setdefault("_corpus_worker", ModuleType("_corpus_worker"))).setdefault("kept", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, written once as a table in the shared checkpoint folder and read from there.

    Later steps neither repeat the work nor depend on shuffle files of an
    executor that may be lost. The table goes when the session ends.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession) -> str:
    """A path of its own under the shared checkpoint folder, removed when the session ends."""
    path = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(folder)
    return path
