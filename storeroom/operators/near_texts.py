"""Finding texts that are one typing error apart, without comparing all of them.

One typing error is a character missing, added or replaced, or two neighbouring
characters swapped. Two texts that are one such error apart become equal when at
most one character is deleted from each. So each text is listed under the hashes
of itself and of all its shorter forms, and texts only meet where a hash is the
same; each meeting is then checked on the texts. Since the texts are distinct,
few can share a shorter form, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether two texts differ by exactly one typing error, counted in Unicode code points."""
    same_length = F.char_length(a) == F.char_length(b)

    def swapped(place: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), place - 1), F.substring(a, place + 1, F.lit(1)), F.substring(a, place, F.lit(1)),
                        F.substring(a, place + 2, F.char_length(a)))

    places = F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1)))
    return (a != b) & ((F.levenshtein(a, b, 1) == 1) | (same_length & F.exists(places, lambda place: swapped(place) == b)))


def _short_forms(text: Column, more: Sequence[Column]) -> Column:
    """Hashes of ``text`` and of it without each one of its characters, with the values of ``more``."""
    def without(place: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.char_length(text))), *more)

    # Place 0 deletes nothing: the text begins at 1.
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.char_length(text)), lambda place: F.when(
        place == 0, F.xxhash64(text, *more)).otherwise(without(place))))


def near_texts(left: DataFrame, right: DataFrame, text: str, same: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows whose ``text`` differs by one typing error and whose columns ``same`` are equal.

    Both sides have distinct rows of ``text`` and ``same``; nulls match nothing. Returns each
    pair once, the left row's columns as they are and the right row's text as ``near_text``.
    """
    columns = [text, *same]

    def known(side: DataFrame, row: str) -> DataFrame:
        return side.select(columns).na.drop().withColumn(row, F.xxhash64(*columns))

    def listed(side: DataFrame, row: str) -> DataFrame:
        # Only two numbers per form are shuffled; the few rows that meet get their texts back afterwards.
        return known(side, row).select(row, F.explode(_short_forms(F.col(text), [F.col(c) for c in same])).alias("form"))

    # Spark takes the forms for as few as the texts, and would send all of them through the driver.
    met = listed(left, "one").join(listed(right, "other").hint("merge"), "form").where("one <> other").select("one", "other").distinct()
    a, b = known(left, "one").alias("a"), known(right, "other").alias("b")
    pairs = met.join(a, "one").join(b, "other")
    equal = one_typing_error(F.col(f"a.{text}"), F.col(f"b.{text}"))
    for column in same:
        equal &= F.col(f"a.{column}") == F.col(f"b.{column}")
    return pairs.where(equal).select(*[f"a.{c}" for c in columns], F.col(f"b.{text}").alias("near_text")).distinct()


def near_text_links(rows: DataFrame, text: str, same: Sequence[str], node: str) -> DataFrame:
    """Links that join the nodes of all rows one typing error apart in ``text`` and equal in the columns ``same``.

    ``rows`` has each ``text`` with its ``same`` once; nulls match nothing. Returns
    ``one`` and ``other``. Texts that lack the same character place and are else
    equal are all near each other, so each is only linked to the least node among
    them: links grow with the texts, not with their pairs.
    """
    value = F.col(text)

    def form(shorter: Column, place: Column, letter: Column) -> Column:
        # Two hashes, since one alone may be equal by chance among very many forms.
        keyed = [shorter, *map(F.col, same)]
        return F.struct(F.xxhash64(*keyed).alias("form"), F.hash(*keyed).alias("check"), place.alias("place"), letter.alias("letter"))

    def without(place: Column) -> Column:
        shorter = F.concat(F.substring(value, F.lit(1), place - 1), F.substring(value, place + 1, F.char_length(value)))
        return form(F.when(place == 0, value).otherwise(shorter), place, F.ascii(F.substring(value, place, F.lit(1))))

    forms = rows.na.drop(subset=[text, *same]).select(
        F.col(node).alias("one"), F.inline(F.transform(F.sequence(F.lit(0), F.char_length(value)), without)))
    shared = Window.partitionBy("form", "check")
    before = F.lag(F.struct("place", "one")).over(Window.partitionBy("form", "check", "letter").orderBy("place"))
    near = (forms.withColumn("whole", F.max(F.when(F.col("place") == 0, F.col("one"))).over(shared))
            .withColumn("replaced", F.min("one").over(Window.partitionBy("form", "check", "place")))
            .withColumn("before", before)
            # The same character one place further on: two neighbours swapped.
            .withColumn("swapped", F.when((F.col("place") > 1) & (F.col("before.place") == F.col("place") - 1), F.col("before.one"))))
    return near.select("one", F.explode(F.array("whole", "replaced", "swapped")).alias("other")).where("one <> other").distinct()
