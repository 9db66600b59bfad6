"""Finding licence and copyright notices in documents.

A scan looks for a few signs that every notice bears, gates each rule by its
keyword, runs the expressions that remain, and turns their matches into word intervals. A match that lies within the interval
of a rule of at least its priority is suppressed, so the specific notice
speaks for itself. Everything is a built-in expression over one row; no row
leaves its partition.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.llm.license_rules import GRANT, LICENSE_RULES, SIGNS, LicenseRule

# Everything but digits, letters and characters outside ASCII parts words.
_PARTING = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# What lies between words, unless it is a single space already.
_BETWEEN_WORDS = f"[{_PARTING}&&[^ ]][{_PARTING}]*+| [{_PARTING}]++"
# Put around matches; normalised text holds no such characters.
_OPEN, _CLOSE = "\x01", "\x02"
# Matches that are weighed against each other before the next block of them.
FOLDED_AT_ONCE = 256
_GATES = "array<struct<keyword:string, rules:array<struct<label:string, priority:int, pattern:string, base:boolean>>>>"


def normalized_words(text: Column) -> Column:
    """The words of ``text`` in lower case, each between single spaces; null counts as empty."""
    parted = F.regexp_replace(F.coalesce(text, F.lit("")), _BETWEEN_WORDS, " ")
    return F.concat(F.lit(" "), F.trim(F.lower(parted)), F.lit(" "))


def word_count(words: Column) -> Column:
    """Number of words in the result of :func:`normalized_words`."""
    spaces = F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))
    return F.when(words == "  ", 0).otherwise(spaces - 1).cast("long")


def _gates(rules: tuple[LicenseRule, ...]) -> Column:
    by_keyword: dict[str, list[dict]] = {}
    for rule in rules:
        by_keyword.setdefault(rule.keyword, []).append(
            {"label": rule.label, "priority": rule.priority, "base": rule.base, "pattern": f"(?<= )(?:{rule.pattern})(?= )"})
    return F.from_json(F.lit(json.dumps([{"keyword": k, "rules": r} for k, r in by_keyword.items()])), _GATES)


def _word_places(words: Column, has_mark) -> Column:
    # The first element stands before the leading space.
    places = F.transform(words, lambda word, i: F.when(has_mark(word), i - 1))
    return F.filter(places, lambda i: i.isNotNull())


def _matches(words: Column, rule: Column) -> Column:
    """Word intervals (first and last word) of all matches of one rule."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(f"{_OPEN}$0{_CLOSE}")), " ")
    spans = F.arrays_zip(_word_places(marked, lambda w: F.startswith(w, F.lit(_OPEN))).alias("a"),
                         _word_places(marked, lambda w: F.endswith(w, F.lit(_CLOSE))).alias("b"))
    # Field order is sort order: by start, the longer and the stronger first.
    return F.transform(spans, lambda s: F.struct(
        s["a"].cast("long").alias("first"), (-s["b"]).cast("long").alias("minus_last"), (-rule["priority"]).alias("minus_priority"),
        rule["label"].alias("label"), rule["base"].alias("base")))


def _unsuppressed(found: Column) -> Column:
    """Drop matches within an earlier one of at least their priority; base matches stay."""
    # reach[p] is the furthest last word of all matches of priority p or more so far.
    none = F.array(*[F.lit(-1).cast("long")] * (GRANT + 1))
    empty = F.filter(found, lambda m: F.lit(False))

    def step(state: Column, match: Column) -> Column:
        last, priority = -match["minus_last"], -match["minus_priority"]
        free = match["base"] | (F.get(state["reach"], priority) < last)
        return F.struct(
            F.when(free, F.array_append(state["kept"], match)).otherwise(state["kept"]).alias("kept"),
            F.transform(state["reach"], lambda r, i: F.when(i <= priority, F.greatest(r, last)).otherwise(r)).alias("reach"))

    # Each step copies the matches kept so far, so they are kept by blocks: a text with very many notices stays cheap.
    def block_step(state: Column, start: Column) -> Column:
        block = F.aggregate(F.slice(found, start, FOLDED_AT_ONCE), F.struct(empty.alias("kept"), state["reach"].alias("reach")), step)
        # As an argument the block's result can be used twice; written twice, it would be worked out twice.
        return F.get(F.transform(F.array(block), lambda b: F.struct(
            F.array_append(state["kept"], b["kept"]).alias("kept"), b["reach"].alias("reach"))), F.lit(0))

    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(FOLDED_AT_ONCE)), lambda _: F.size(found) > 0)
    blocks = F.struct(F.array(empty).alias("kept"), none.alias("reach"))
    return F.aggregate(starts, blocks, block_step, lambda state: F.flatten(state["kept"]))


def detect_licenses(docs: DataFrame, text_col: str = "text", rules: tuple[LicenseRule, ...] = LICENSE_RULES) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, the notices in each whole text.

    ``licenses`` is an array of ``first`` and ``last`` (word places from 0),
    ``priority``, ``label`` and ``base``, in order of their start. It is empty
    for texts without notices and for null texts. Columns of ``docs`` with
    these names are replaced; all rows stay.
    """
    words = F.col("__words")
    fired = F.filter(_gates(rules), lambda gate: F.contains(words, gate["keyword"]))
    candidates = F.flatten(F.transform(fired, lambda gate: gate["rules"]))
    found = F.array_sort(F.flatten(F.transform(candidates, lambda rule: _matches(words, rule))))
    suspicious = reduce(or_, [F.contains(words, F.lit(sign)) for sign in SIGNS])
    unsuppressed = F.get(F.transform(F.array(F.when(suspicious, found)), _unsuppressed), F.lit(0))
    kept = F.transform(unsuppressed, lambda m: F.struct(
        m["first"].alias("first"), (-m["minus_last"]).alias("last"), (-m["minus_priority"]).alias("priority"), m["label"].alias("label"),
        m["base"].alias("base")))
    kept = F.coalesce(kept, F.array())
    return (docs.withColumn("__words", normalized_words(F.col(text_col)))
            .withColumns({"n_words": word_count(words), "licenses": kept}).drop("__words"))


def license_summary(docs: DataFrame, rules: tuple[LicenseRule, ...] = LICENSE_RULES) -> DataFrame:
    """One row per document: base notices with their places, all labels, and a score.

    Returns ``doc_id``, ``n_words``, ``n_base``, ``first_word`` and ``last_word``
    (smallest and largest start of a base notice), ``base_labels``, ``labels``
    (distinct, sorted, joined by commas) and ``score``, the strength of the best
    evidence from 0 (none) to 1 (a licence grant).
    """
    found = detect_licenses(docs.select("doc_id", "text"), rules=rules).select("doc_id", "n_words", "licenses")
    every = F.col("licenses")
    base = F.filter(every, lambda m: m["base"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["first"])
    best = F.array_max(F.transform(every, lambda m: m["priority"]))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(every).alias("labels"),
        (F.coalesce(best, F.lit(0)) / GRANT).alias("score"))
