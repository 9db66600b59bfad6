"""Tables that grow by batches, each taken in exactly once.

A batch writes into folders of its own and becomes valid with one row in the log,
written last. A batch that is repeated after a stop is found in the log, or starts
over beside its unfinished folders, which no reader sees. Batches have rising
numbers: those of a stream, or a mark of how far the input has been read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeroom.sources.tables import new_run_id

_LOG_SCHEMA = "batch long, folder string"


class BatchTables:
    """The tables under ``root`` as of the batches finished so far; ``exists`` says whether there are any."""

    def __init__(self, spark: SparkSession, root: str, exists: bool) -> None:
        self.spark, self.root = spark, root
        rows = spark.read.schema(_LOG_SCHEMA).json(f"{root}/log").collect() if exists else []
        self.finished = {row.batch: row.folder for row in rows}
        self._folder = new_run_id()

    @property
    def last(self) -> int | None:
        """The number of the last finished batch."""
        return max(self.finished, default=None)

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """This batch's part of ``table``, written and read back."""
        path = f"{self.root}/{table}/{self._folder}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def all_parts(self, table: str, like: DataFrame) -> DataFrame:
        """What all finished batches wrote to ``table``, with the columns of ``like``."""
        paths = [f"{self.root}/{table}/{folder}" for folder in self.finished.values()]
        return self.spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)

    def last_part(self, table: str) -> DataFrame | None:
        """What the last finished batch wrote to ``table``."""
        return self.spark.read.parquet(f"{self.root}/{table}/{self.finished[self.last]}") if self.finished else None

    def finish(self, number: int) -> None:
        """Let what this batch wrote count from now on."""
        row = self.spark.createDataFrame([(number, self._folder)], _LOG_SCHEMA)
        row.coalesce(1).write.mode("append").json(f"{self.root}/log")
