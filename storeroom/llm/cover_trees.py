"""Exact search for the largest inner products, with cover trees on both sides.

Vectors are rounded to integers, so scores are exact. Candidates and queries
are dealt to blocks around pivot vectors, and a cover tree is built over each
block: every node covers its vectors within a radius, and children cover theirs
within half of it. A search descends a query tree and a candidate tree
together. Two nodes with centres ``q`` and ``c`` and radii ``a`` and ``b`` hold no
score above ``q.c + a|c| + b|q| + ab``; a pair of nodes is dropped once that lies
below the worst k-th score of the queries in the node.

Each query block first searches its most promising candidate block. The k-th
scores found there let most other pairs of blocks go before any vector moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeroom.llm.batches import checkpointed

SCALE = 1024
K = 10
# Vectors per candidate block and per query block.
CANDIDATE_ROWS = 2048
QUERY_ROWS = 512
# Pivots are a sample of candidates of at most this size, so they can be sent to every task.
MOST_PIVOTS = 512
LEAF_ROWS = 32
# Possible centres of children that are compared with all vectors of a node at once.
HEADS_AT_ONCE = 64

_BLOCK = "dim int, block long, ids binary, vectors binary, nodes binary, centre array<double>, radius double"


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector``: every component as ``floor(scale * x)``.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return (df.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")))


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A cover tree over the rows of ``points``.

    Returns the order of rows by node, and the nodes: start, stop, centre row,
    radius, first child and number of children. Children lie behind each other;
    what lies too thin for a node of its own shares one with its parent's radius.
    """
    order = np.arange(len(points))
    nodes: list[list[float]] = [[0, len(points), 0, 0.0, 0, 0]]
    todo = [0]
    while todo:
        at = todo.pop()
        start, stop, centre = (int(v) for v in nodes[at][:3])
        members = order[start:stop]
        offsets = points[members] - points[centre]
        squares = (offsets ** 2).sum(axis=1)
        # Rounded up, so that no vector lies outside by a rounding error.
        nodes[at][3] = radius = float(np.sqrt(squares.max(initial=0.0)) * (1 + 1e-12))
        if len(members) <= LEAF_ROWS or radius <= 1:
            continue
        groups, thin, left = [], [], np.ones(len(members), dtype=bool)
        for first in range(0, len(members), HEADS_AT_ONCE):
            heads = first + np.flatnonzero(left[first: first + HEADS_AT_ONCE])
            # Squared distances by products: taken from the centre, their rounding errors are far below the radius.
            apart = squares[heads, None] + squares - 2 * offsets[heads] @ offsets.T
            for head, near in zip(heads, apart <= (radius / 2) ** 2, strict=True):
                if left[head]:
                    near &= left
                    left ^= near
                    (groups if near.sum() >= LEAF_ROWS else thin).append((int(members[head]), members[near]))
        if not groups:
            continue
        nodes[at][4], nodes[at][5] = len(nodes), len(groups) + bool(thin)
        for head, group in groups:
            todo.append(len(nodes))
            nodes.append([start, start + len(group), head, 0.0, 0, 0])
            order[start: start + len(group)] = group
            start += len(group)
        if thin:
            order[start:stop] = np.concatenate([group for _, group in thin])
            nodes.append([start, stop, centre, radius, 0, 0])
    return order, np.array(nodes)


class TopScores:
    """The best candidates of each query so far; equal scores go to the smaller id."""

    def __init__(self, k: int, floors: np.ndarray) -> None:
        self.k, self.worst = k, floors.copy()
        self.found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in floors]

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.found[query][0], scores), np.append(self.found[query][1], ids)
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.worst[query] = max(self.worst[query], scores[best[-1]])

    def answers(self, query_ids: np.ndarray) -> dict[str, np.ndarray]:
        """The best candidates of all queries as columns, one row per query and candidate."""
        scores, ids = (np.concatenate(column) for column in zip(*self.found, strict=True))
        return {"query_id": np.repeat(query_ids, [len(own) for _, own in self.found]), "vec_id": ids, "score": scores}


def search_trees(queries: tuple, candidates: tuple, k: int, floors: np.ndarray) -> TopScores:
    """Search two blocks, each given as ids, vectors and nodes in tree order with node centres.

    Only scores of at least ``floors`` (one per query) matter. A candidate with
    the id of the query is passed over.
    """
    q_ids, q, q_nodes, q_centres = queries
    c_ids, c, c_nodes, c_centres = candidates
    top = TopScores(k, floors)
    q_size, c_size = (np.sqrt((m ** 2).sum(axis=1)) for m in (q_centres, c_centres))

    def bounds(a: int, b: slice) -> np.ndarray:
        reach, radii = q_nodes[a, 3], c_nodes[b, 3]
        return c_centres[b] @ q_centres[a] + reach * c_size[b] + radii * q_size[a] + reach * radii + 1

    todo = [(0, 0, np.inf)]
    while todo:
        a, b, bound = todo.pop()
        (q_from, q_to), (c_from, c_to) = q_nodes[a, :2].astype(int), c_nodes[b, :2].astype(int)
        if bound < top.worst[q_from:q_to].min():
            continue
        if c_nodes[b, 5]:
            children = slice(int(c_nodes[b, 4]), int(c_nodes[b, 4] + c_nodes[b, 5]))
            limits = bounds(a, children)
            todo += [(a, children.start + int(i), limits[i]) for i in np.argsort(limits)]
        elif q_nodes[a, 5]:
            first = int(q_nodes[a, 4])
            todo += [(child, b, bounds(child, slice(b, b + 1))[0]) for child in range(first, first + int(q_nodes[a, 5]))]
        else:
            scores = q[q_from:q_to] @ c[c_from:c_to].T
            ids = c_ids[c_from:c_to]
            good = (scores >= top.worst[q_from:q_to, None]) & (q_ids[q_from:q_to, None] != ids)
            for row in np.flatnonzero(good.any(axis=1)):
                top.offer(q_from + row, scores[row, good[row]].astype(np.int64), ids[good[row]])
    return top


def _numbers(vectors: np.ndarray) -> np.ndarray:
    """Doubles where all products are exact in them, else Python's integers."""
    largest = float(np.abs(vectors).max(initial=0))
    return vectors.astype(np.float64 if largest ** 2 * vectors.shape[1] < 2 ** 51 else object)


def _unpacked(row, side: str, dim: int) -> tuple:
    ids = np.frombuffer(row[f"{side}_ids"], dtype=np.int64)
    vectors = np.frombuffer(row[f"{side}_vectors"], dtype=np.int64).reshape(-1, dim)
    nodes = np.frombuffer(row[f"{side}_nodes"]).reshape(-1, 6 + dim)
    return ids, _numbers(vectors), nodes[:, :6], nodes[:, 6:]


def _blocks(vectors: DataFrame, rows: int, pivots: DataFrame) -> DataFrame:
    """Deal vectors to blocks of about ``rows`` around their nearest pivots, one row per block with its tree."""
    heads = {dim: np.array(part["vector"].tolist(), dtype=np.float64) for dim, part in pivots.toPandas().groupby("dim")}
    sizes = {row.dim: row["count"] for row in vectors.groupBy("dim").count().collect()}

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby("dim"):
                own = heads[dim][: max(1, sizes[dim] // rows)]
                points = np.array(part["vector"].tolist(), dtype=np.float64).reshape(len(part), dim)
                yield part.assign(cell=((own ** 2).sum(axis=1) - 2 * points @ own.T).argmin(axis=1))

    celled = checkpointed(vectors.mapInPandas(nearest, "id long, vector array<long>, dim int, cell long"))
    # A crowded cell, such as one of many equal vectors, is dealt to several blocks by a hash of the id.
    crowds = celled.groupBy("dim", "cell").count().withColumn("blocks", F.ceil(F.col("count") / rows)).drop("count")
    dealt = celled.join(F.broadcast(crowds), ["dim", "cell"]).withColumn(
        "block", F.col("cell") * 2 ** 32 + F.pmod(F.xxhash64("id"), "blocks"))

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id", kind="stable")
        vectors = np.array(part["vector"].tolist(), dtype=np.int64).reshape(len(part), key[0])
        points = vectors.astype(np.float64)
        order, nodes = cover_tree(points)
        packed = np.hstack([nodes, points[nodes[:, 2].astype(int)]])
        return pd.DataFrame({"dim": [key[0]], "block": [key[1]], "ids": [part["id"].to_numpy()[order].tobytes()],
                             "vectors": [vectors[order].tobytes()], "nodes": [packed.tobytes()],
                             "centre": [points[0]], "radius": [nodes[0, 3]]})

    return checkpointed(dealt.groupBy("dim", "block").applyInPandas(build, _BLOCK))


def _sided(blocks: DataFrame, side: str) -> DataFrame:
    return blocks.select("dim", *(F.col(c).alias(f"{side}_{c}") for c in blocks.columns if c != "dim"))


def _searched(pairs: DataFrame, k: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                queries, candidates = (_unpacked(row, side, row["dim"]) for side in "qc")
                floors = np.full(len(queries[0]), -np.inf)
                if row["floors"] is not None:
                    known = dict(zip(row["floor_ids"], row["floors"], strict=True))
                    floors = np.array([known.get(i, -np.inf) for i in queries[0].tolist()])
                top = search_trees(queries, candidates, k, floors)
                yield pd.DataFrame({"block": row["q_block"], "dim": row["dim"], **top.answers(queries[0])})

    return pairs.mapInPandas(run, "block long, dim int, query_id long, vec_id long, score long")


def _limit(dim_pairs: DataFrame) -> Column:
    """The largest score that a pair of blocks can hold."""
    product = F.aggregate(F.zip_with("q_centre", "c_centre", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    size = lambda side: F.sqrt(F.aggregate(f"{side}_centre", F.lit(0.0), lambda total, v: total + v * v))
    return (product + F.col("q_radius") * size("c") + F.col("c_radius") * size("q") + F.col("q_radius") * F.col("c_radius")) * (1 + 1e-9) + 1


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables are ``id`` and ``vector`` as :func:`integer_vectors` gives them,
    with one row per id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores are ranked by the smaller id. A query is never its
    own answer, gets all candidates where there are fewer than ``k``, and meets
    only vectors of its own length.
    """
    with_dim = lambda df: df.withColumn("dim", F.size("vector"))
    candidates, queries = checkpointed(with_dim(candidates)), checkpointed(with_dim(queries))
    by_hash = Window.partitionBy("dim").orderBy(F.xxhash64("id"), "id")
    pivots = checkpointed(candidates.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= MOST_PIVOTS)
                          .orderBy("dim", "place").select("dim", "vector"))
    known = queries.join(F.broadcast(pivots.select("dim").distinct()), "dim", "left_semi")
    q, c = _sided(_blocks(known, QUERY_ROWS, pivots), "q"), _sided(_blocks(candidates, CANDIDATE_ROWS, pivots), "c")

    outline = lambda df, side: df.select("dim", f"{side}_block", f"{side}_centre", f"{side}_radius")
    pairs = outline(q, "q").join(outline(c, "c"), "dim")
    pairs = checkpointed(pairs.select("dim", "q_block", "c_block", _limit(pairs).alias("limit")))
    best = pairs.groupBy("dim", "q_block").agg(F.max_by("c_block", F.struct("limit", "c_block")).alias("c_block"))
    packed = lambda df: df.join(q.drop("q_centre", "q_radius"), ["dim", "q_block"]).join(c.drop("c_centre", "c_radius"), ["dim", "c_block"])
    none = {"floor_ids": F.lit(None).cast("array<long>"), "floors": F.lit(None).cast("array<double>")}
    first = _searched(packed(best.withColumns(none)), k)
    floors = first.groupBy("dim", F.col("block").alias("q_block"), "query_id").agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("floor"))
    per_block = checkpointed(floors.groupBy("dim", "q_block").agg(
        F.collect_list(F.struct("query_id", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))).alias("known"),
        F.count("floor").alias("full"), F.min("floor").alias("least")))
    rows = q.select("dim", "q_block", (F.octet_length("q_ids") / 8).alias("rows"))
    open_pairs = pairs.join(rows, ["dim", "q_block"]).join(per_block, ["dim", "q_block"], "left").where(
        "full is null or full < rows or limit >= least").select(
        "dim", "q_block", "c_block", F.col("known.query_id").alias("floor_ids"), F.col("known.floor").alias("floors"))
    found = _searched(packed(open_pairs), k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
