"""Column-shaping operators that keep open schemas open.

Staging models start from every stored column, so these operators take the
column list from the input DataFrame and never hard-code one. Columns are
addressed with ``df[name]`` so names holding dots or spaces work too.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame

from storeroom.sources.catalog import require_columns


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place: same position, the old name is gone.

    Unlike ``withColumnsRenamed``, a name that is not in ``df`` is an error.
    """
    require_columns(df, mapping.keys(), "rename_columns input")
    return df.select(*[df[c].alias(mapping[c]) if c in mapping else df[c] for c in df.columns])


def append_aliases(df: DataFrame, aliases: Iterable[tuple[str, str]]) -> DataFrame:
    """Append copies of existing columns under new names; originals stay.

    ``aliases`` holds ``(existing, new)`` pairs, appended in order after all
    input columns.
    """
    aliases = list(aliases)
    require_columns(df, [old for old, _ in aliases], "append_aliases input")
    return df.select("*", *[df[old].alias(new) for old, new in aliases])


def replace_column_last(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Drop column ``name`` and add ``value`` under that name as the last column.

    ``value`` may be computed from the column it replaces.
    """
    require_columns(df, [name], "replace_column_last input")
    return df.select(*[df[c] for c in df.columns if c != name], value.alias(name))


def select_columns(df: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    """Project ``df`` onto ``columns`` in the given order."""
    return df.select(*[df[c] if isinstance(c, str) else c for c in columns])
