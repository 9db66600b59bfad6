"""Equi-joins that keep every row of one side and stay balanced under skew.

A plain left outer sort-merge join sends every row of a join key to one task.
Spark's adaptive execution splits an oversized partition only on the side
whose rows are kept (the left side of a left join). When the other side holds
a hot key - one order with a third of all delivery rows, one address with a
third of all survey answers - a single task would do a third of the work.

:func:`keep_all_left_join` therefore writes the left outer join as the union
of three parts that each stay balanced:

* matched rows: an inner join on non-null keys, which adaptive execution may
  split on either side;
* unmatched rows: the left rows that find none of the right side's
  *distinct* keys, which cannot be skewed, padded with nulls;
* rows whose key is null: they never match, so they bypass the shuffle and are
  padded with nulls directly.

The matched and unmatched parts repartition the left side identically, so
Spark reuses that shuffle instead of writing it twice. The key lookup builds a
hash table of the distinct keys per partition and streams the left side
unsorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_padded(df: DataFrame, left_columns: Sequence[str], right: DataFrame, right_columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in right.schema.fields}
    return df.select(
        *[df[c] for c in left_columns],
        *[F.lit(None).cast(types[c]).alias(c) for c in right_columns],
    )


def keep_all_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
) -> DataFrame:
    """Left outer equi-join ``left[left_key] == right[right_key]``.

    Every left row appears once per matching right row, or once with null
    right columns when nothing matches; null keys never match. The output has
    all left columns, then all right columns; the two sides must not share
    column names.
    """
    shared = set(left.columns) & set(right.columns)
    if shared:
        raise ValueError(f"keep_all_left_join inputs share column names {sorted(shared)}; rename one side")
    left_columns, right_columns = list(left.columns), list(right.columns)

    keyed_left = left.where(left[left_key].isNotNull())
    keyed_right = right.where(right[right_key].isNotNull())

    matched = keyed_left.join(keyed_right, keyed_left[left_key] == keyed_right[right_key], "inner")
    matched = matched.select(*[matched[c] for c in left_columns + right_columns])

    # Written as an outer join plus a null test rather than an anti join:
    # Catalyst moves anti joins below the left side's projections, which
    # would give the two parts different left shuffles and defeat reuse.
    right_keys = keyed_right.select(keyed_right[right_key].alias("__matched_key")).distinct().hint("shuffle_hash")
    flagged = keyed_left.join(right_keys, keyed_left[left_key] == right_keys["__matched_key"], "left")
    unmatched = flagged.where(flagged["__matched_key"].isNull())

    null_keyed = left.where(left[left_key].isNull())
    return (
        matched
        .unionByName(_null_padded(unmatched, left_columns, right, right_columns))
        .unionByName(_null_padded(null_keyed, left_columns, right, right_columns))
    )


def rows_without_match(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows whose key is null or equals no non-null ``right_key`` value.

    Rows keep their columns and multiplicity. Both sides reach the join straight
    from their shuffle, so adaptive execution can split a hot or null key on the
    left; a distinct step on the right would prevent that.
    """
    keys = right.where(right[right_key].isNotNull()).select(right[right_key].alias("__match_key"))
    return left.join(keys, left[left_key] == keys["__match_key"], "left_anti")
