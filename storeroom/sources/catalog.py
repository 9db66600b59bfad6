"""Raw sources, addressed by logical name.

Models never name a physical table. They ask for a source by its logical
``(source, table)`` pair, and a :class:`SourceCatalog` resolves it to the stored
table: ``ecomm.orders``, for example, is stored as ``orders_us``. Each source
also declares the columns the models rely on; reading a source whose stored
schema lacks one of them fails at once, before any job runs, instead of deep
inside a join. Columns beyond the declared ones pass through untouched.

Sources are read with plain ``spark.read`` (a directory of Parquet tables) or
``spark.read.table`` (a catalog database), so Spark prunes columns and pushes
filters into the scan for whatever the models select.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """A source or model input lacks columns that the models need."""


@dataclass(frozen=True)
class SourceTable:
    """One raw table: its logical name, stored name and required columns."""

    source: str
    table: str
    identifier: str
    required_columns: tuple[str, ...] = ()

    @property
    def logical_name(self) -> str:
        return f"{self.source}.{self.table}"


# The five raw e-commerce sources and the columns the models read from each.
DEFAULT_SOURCES: tuple[SourceTable, ...] = (
    SourceTable("ecomm", "customers", "customers", ("id", "email")),
    SourceTable("ecomm", "orders", "orders_us", ("id", "customer_id", "created_at", "status", "total_amount")),
    SourceTable("ecomm", "deliveries", "deliveries", ("id", "order_id", "status", "picked_up_at", "delivered_at")),
    SourceTable("sheets", "customer_survey_responses", "customer_survey_responses",
                ("customer_email", "satisfaction_score", "survey_date")),
    SourceTable("stripe", "payments", "payments", ("json_data",)),
)


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has every column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s) {missing}; it has {df.columns}")


class SourceCatalog:
    """Resolves logical source names and reads the stored tables.

    ``location`` is a directory holding one Parquet table per stored name, laid
    out by ``path_template`` (``{location}/{identifier}.parquet`` by default).
    Without a location, tables are read from the Spark catalog, in
    ``database`` when one is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        *,
        database: str | None = None,
        sources: Iterable[SourceTable] = DEFAULT_SOURCES,
        path_template: str = "{location}/{identifier}.parquet",
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self.database = database
        self.path_template = path_template
        self.file_format = file_format
        self._tables: Mapping[tuple[str, str], SourceTable] = {(t.source, t.table): t for t in sources}

    def table(self, source: str, table: str) -> SourceTable:
        try:
            return self._tables[(source, table)]
        except KeyError:
            known = sorted(f"{s}.{t}" for s, t in self._tables)
            raise KeyError(f"unknown source {source}.{table}; known: {known}") from None

    def path(self, source: str, table: str) -> str:
        """Stored location of a source table (directory-backed catalogs only)."""
        if self.location is None:
            raise ValueError("this catalog reads from the Spark catalog, not from paths")
        entry = self.table(source, table)
        return self.path_template.format(location=self.location, identifier=entry.identifier)

    def read(self, source: str, table: str) -> DataFrame:
        """Full scan of one source table, with its stored columns and types."""
        entry = self.table(source, table)
        if self.location is not None:
            df = self.spark.read.format(self.file_format).load(self.path(source, table))
        else:
            name = f"{self.database}.{entry.identifier}" if self.database else entry.identifier
            df = self.spark.read.table(name)
        require_columns(df, entry.required_columns, f"source {entry.logical_name} ({entry.identifier})")
        return df

    def schema(self, source: str, table: str):
        return self.read(source, table).schema


def read_source(spark: SparkSession, location: str | None, source: str, table: str) -> DataFrame:
    """Read one raw source by logical name from a directory of stored tables."""
    return SourceCatalog(spark, location).read(source, table)
