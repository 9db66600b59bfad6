"""Document quality, learned from preferences between pairs of documents.

A Bradley-Terry model gives each document a strength, a weighted sum of its
text features, and says that a document is preferred with the probability
``sigmoid(difference of strengths)``. Every labelled good document is preferred
to every labelled bad one; the weights minimise the logistic loss over all these
pairs. The quantile of strengths that leaves out the labelled share of bad
documents is the line between accepted and rejected, and scores are scaled so
that this line is at ``ACCEPTED``.

The pairs are never listed. Documents of one label and nearly equal strength form
a cell, and the loss of all pairs of two cells follows from the sums of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from storeroom.llm.batches import ASCII_LOWER, checkpointed, map_batches, utf8_values

# Score from which a document is accepted.
ACCEPTED = 0.7
PENALTY = 1e-4
# Width of a cell of strengths, and the number of cells on either side of 0; the outer ones are open.
CELL = 0.125
CELLS = 500

FEATURES = ("log_bytes", "upper", "digits", "pipes", "marks", "stops", "breaks", "non_ascii", "words_per_byte",
            "distinct_words", "repeated_lines", "byte_entropy", "common_word", "short_text", "next_word_repeats")

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_features(text: bytes) -> list[float]:
    """``FEATURES`` of the whole text; all defined for an empty one."""
    size = len(text)
    seen = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    share = seen / max(size, 1)
    letters = max(int(seen[_LETTERS].sum()), 1)
    words = text.translate(ASCII_LOWER).split()
    lines = [line for line in text.split(b"\n") if line]
    distinct = len(set(words))
    found = share[share > 0]
    follows = sum(map(bytes.__eq__, words, words[1:]))
    total = max(len(words), 1)
    return [
        np.log1p(size),
        seen[65:91].sum() / letters,
        share[48:58].sum(),
        share[ord("|")],
        share[[ord(c) for c in "!?#%$*=~^_@&+<>{}[]\\/"]].sum(),
        share[ord(".")] + share[ord(",")],
        share[10],
        share[128:].sum(),
        len(words) / max(size, 1),
        np.log1p(distinct) / np.log1p(total),
        1 - len(set(lines)) / max(len(lines), 1),
        float(-(found * np.log2(found)).sum()),
        sum(1 for w in words if len(w) <= 3) / total,
        1.0 if len(words) < 20 else 0.0,
        follows / total,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features, with the accepted line already in ``offset``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    offset: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        strength = _expanded(features, self.mean, self.scale) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(strength, -500, 500)))


def _expanded(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features and their squares, so that both ends of a range can count as bad."""
    z = np.clip((features - mean) / scale, -8, 8)
    return np.hstack([z, z * z / 4])


def _cell_sums(rows: np.ndarray, good: np.ndarray, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Count, sums and sums of products of the rows of each cell, as one matrix; odd cells are of good documents."""
    cells = 2 * np.clip(np.floor(rows @ weights / CELL), -CELLS, CELLS).astype(np.int64) + good
    order = cells.argsort(kind="stable")
    found, starts = np.unique(cells[order], return_index=True)
    for cell, part in zip(found.tolist(), np.split(np.insert(rows, 0, 1, axis=1)[order], starts[1:]), strict=True):
        yield cell, part.T @ part


def _newton_step(sums: dict[int, np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Newton's step for the mean loss of all pairs of a good and a bad document."""
    g, b = (np.array([sums[cell] for cell in sorted(sums) if cell % 2 == label]) for label in (1, 0))
    n_g, n_b, sum_g, sum_b = g[:, 0, 0], b[:, 0, 0], g[:, 0, 1:], b[:, 0, 1:]
    lead = (sum_g @ weights / n_g)[:, None] - sum_b @ weights / n_b
    lost = 1 / (1 + np.exp(np.clip(lead, -500, 500)))
    bend = lost * (1 - lost)
    pairs = n_g.sum() * n_b.sum()
    slope = PENALTY * weights - (lost @ n_b @ sum_g - n_g @ lost @ sum_b) / pairs
    crossed = sum_g.T @ bend @ sum_b
    curve = np.tensordot(bend @ n_b, g[:, 1:, 1:], 1) + np.tensordot(n_g @ bend, b[:, 1:, 1:], 1) - crossed - crossed.T
    return np.linalg.solve(curve / pairs + PENALTY * np.eye(len(weights)), slope)


def _fitted_weights(width: int, sums_at: Callable[[np.ndarray], dict[int, np.ndarray]]) -> np.ndarray:
    weights = np.zeros(width)
    for _ in range(30):
        step = _newton_step(sums_at(weights), weights)
        weights -= step
        if np.abs(step).max() < 0.01:
            break
    return _settled(weights)


def _settled(values: np.ndarray) -> np.ndarray:
    """Values without the last digits, which depend on the order in which Spark adds."""
    return np.array([float(f"{v:.8g}") for v in values])


def _accept_all(width: int) -> QualityModel:
    return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width), 50.0)


def _offset(line: float) -> float:
    """What puts a strength of ``line`` at ``ACCEPTED``."""
    return float(np.log(ACCEPTED / (1 - ACCEPTED)) - np.floor(line * 1e6) / 1e6)


def fit_preferences(good: np.ndarray, bad: np.ndarray, bad_share: float) -> QualityModel:
    """Fit the ranking from feature rows of good and bad documents that are at hand.

    ``bad_share`` is the share of bad documents among all labelled ones. With
    one of the labels missing nothing can be ranked, and all are accepted.
    """
    if not len(good) or not len(bad):
        return _accept_all(good.shape[1] if good.size else len(FEATURES))
    both = np.vstack([good, bad])
    mean, scale = both.mean(axis=0), np.maximum(both.std(axis=0), 1e-6)
    rows, labels = _expanded(both, mean, scale), np.repeat([1, 0], [len(good), len(bad)])
    weights = _fitted_weights(rows.shape[1], lambda weights: dict(_cell_sums(rows, labels, weights)))
    strengths = rows @ weights
    share = np.where(labels == 1, (1 - bad_share) / len(good), bad_share / len(bad))
    order = np.argsort(strengths, kind="stable")
    line = strengths[order][min(int(np.searchsorted(np.cumsum(share[order]), bad_share + 1e-9, side="right")), len(order) - 1)]
    return QualityModel(mean, scale, weights, _offset(line))


def _feature_rows(docs: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [text_features(t) for t in utf8_values(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, features array<double>")


def _summed_cells(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> dict[int, np.ndarray]:
    """The sums of every cell over all ``rows``; their number is bounded, however many rows there are."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for good, features in map(_label_and_features, batches):
            for cell, part in _cell_sums(_expanded(features, mean, scale), good, weights):
                sums[cell] = sums.get(cell, 0) + part
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))],
                                         ["cell", "sums"])

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cell": parts["cell"].iloc[:1], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    schema = "cell long, sums array<double>"
    side = len(weights) + 1
    return {row.cell: np.array(row.sums).reshape(side, side)
            for row in rows.mapInArrow(add, schema).groupBy("cell").applyInPandas(total, schema).collect()}


def _label_and_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))


def _value_at(values: DataFrame, place: int) -> float:
    """The value at ``place`` (from 0) in the order of the only column, found by narrowing its range."""
    value = F.col(values.columns[0])
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        part = F.least(F.floor((value - low) / (high - low) * 1000), F.lit(999))
        for row in values.where(value.between(low, high)).groupBy(part.alias("part")).agg(
                F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).orderBy("part").collect():
            if place < row.n:
                low, high = row.low, row.high
                break
            place -= row.n
    return low


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model from ``labels`` (``doc_id``, ``quality`` 1 or 0) of ``docs``.

    All labelled documents count, in the weights and in the accepted line. Labels
    that are null or of unknown documents are left out.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("good")).where("doc_id is not null and good in (0, 1)")
    rows = checkpointed(_feature_rows(docs).join(known, "doc_id").select("good", "features"))
    each = [F.col("features")[i] for i in range(len(FEATURES))]
    count, good, *moments = rows.agg(F.count(F.lit(1)), F.sum("good"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not good or good == count:
        return _accept_all(len(FEATURES))
    mean, scale = _settled(moments[:len(FEATURES)]), np.maximum(_settled(moments[len(FEATURES):]), 1e-6)
    weights = _fitted_weights(2 * len(FEATURES), lambda weights: _summed_cells(rows, mean, scale, weights))

    def strength(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(_expanded(_label_and_features(batch)[1], mean, scale) @ weights)], ["strength"])

    line = _value_at(checkpointed(map_batches(rows, strength, "strength double")), count - good)
    return QualityModel(mean, scale, weights, _offset(line))


def with_quality(docs: DataFrame, model: QualityModel, score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the score (0 to 1) of each whole text; null counts as empty.

    A column that already has the name of ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    place = docs.columns.index("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(np.array([text_features(t) for t in utf8_values(batch.column(place))]))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_col])

    return map_batches(docs, run, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
