"""Nearest neighbours through a tree of k-means cells.

The tree is fitted on a bounded sample; every vector is then filed under one
leaf. A query visits leaves best bin first: a priority queue holds the branches
left aside, and the one whose centre has the largest inner product with the
query comes next. How many leaves a query visits is calibrated on some queries
whose true neighbours are found among all rows: visits widen until the wanted
share of these is reached.

Leaves with many vectors are split into cells of bounded size, and so are the
queries that meet a cell. Scores are inner products in double precision of the
original vectors; ties go to the smaller id. Vectors that are null, zero, of an
unusual length or hold null or non-finite components take no part. An id that
repeats counts once, with its smallest vector.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import shared_root
from kiln.sources.tables import read_table

#: Most vectors the tree is fitted on, and queries its visits are calibrated on.
SAMPLE, CALIBRATION = 20_000, 128
BRANCHES, LEAF_SAMPLES = 8, 512
#: Vectors in a cell, and about as many queries at once against it.
CELL = 4096

FOUND = "query_id bigint, vec_id bigint, score double"


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that take part, one for each id."""
    whole = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<float>"))
            .where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)))
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width:
        rows = rows.where(F.size("embedding") == width["width"])
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@dataclass
class Tree:
    """Nodes in order of creation; ``leaf`` numbers the leaves, -1 for inner nodes."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 3) -> Tree:
        tree, random = cls(), np.random.default_rng(seed)
        tree._grow(sample, random)
        inner = [not kids for kids in tree.children]
        tree.leaf = np.where(inner, np.cumsum(inner) - 1, -1).tolist()
        return tree

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(rows.mean(0))
        self.children.append([])
        if len(rows) > LEAF_SAMPLES:
            centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = closest(rows, centres)
                centres = np.array([rows[nearest == k].mean(0) if (nearest == k).any() else centres[k]
                                    for k in range(BRANCHES)])
            nearest = closest(rows, centres)
            parts = [rows[nearest == k] for k in range(BRANCHES) if (nearest == k).any()]
            if len(parts) > 1:
                self.children[node] = [self._grow(part, random) for part in parts]
        return node

    @property
    def n_leaves(self) -> int:
        return max(self.leaf) + 1

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under."""
        found = np.zeros(len(rows), np.int64)
        ahead = [(0, np.arange(len(rows)))]
        while ahead:
            node, at = ahead.pop()
            if not self.children[node]:
                found[at] = self.leaf[node]
                continue
            kids = self.children[node]
            nearest = closest(rows[at], np.array([self.centres[k] for k in kids]))
            ahead += [(kid, at[nearest == k]) for k, kid in enumerate(kids) if (nearest == k).any()]
        return found

    def visits(self, queries: np.ndarray, most: int, held: np.ndarray | None = None, wanted: int = 0) -> Iterator[list[int]]:
        """For each query its first ``most`` leaves, best bin first.

        ``held`` counts the vectors in each leaf; with it, further leaves follow
        until those visited hold ``wanted`` vectors.
        """
        for products in queries @ np.array(self.centres).T:
            queue, order, seen = [(0.0, 0)], [], 0
            while queue and (len(order) < most or (held is not None and seen < wanted)):
                node = heapq.heappop(queue)[1]
                while self.children[node]:  # down the best branch; the others wait in the queue
                    first, *others = sorted(self.children[node], key=lambda kid: -products[kid])
                    for kid in others:
                        heapq.heappush(queue, (-products[kid], kid))
                    node = first
                order.append(self.leaf[node])
                seen += 0 if held is None else held[order[-1]]
            yield order


def closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best rows of each query, its own left out, as query_id, vec_id and score."""
    parts = []
    for first in range(0, len(queries), 256):
        own, some = query_ids[first:first + 256], queries[first:first + 256]
        rough = np.where(own[:, None] == ids, -np.inf, some @ rows.T)
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        least = np.where(np.isfinite(least), least - 1e-9 * (1 + abs(least)), np.finfo(float).min)
        query, row = np.nonzero(rough >= least[:, None])
        score = np.einsum("ij,ij->i", some[query], rows[row])  # equal vectors get equal scores
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        parts.append((own[query[place < k]], ids[row[place < k]], score[place < k]))
    joined = [np.concatenate(column) for column in zip(*parts, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in joined], names=["query_id", "vec_id", "score"])


def nearest_first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_all(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """True neighbours of a few queries among all vectors."""
    def against(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield best_of(query_ids, queries, batch.column("vec_id").to_numpy(), matrix(batch.column("embedding")), k)
    return nearest_first(vectors.select("vec_id", "embedding").mapInArrow(against, FOUND), k)


def calibrated_visits(vectors: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """How many leaves to visit so that the wanted share of true neighbours is met."""
    some = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION).toArrow()
    ids, rows = some["vec_id"].to_numpy(), matrix(some["embedding"])
    truth = (search_all(vectors, ids, rows, k).join(vectors, "vec_id").select("query_id", "embedding").toArrow())
    if not truth.num_rows:
        return 1
    place = {query: {leaf: n for n, leaf in enumerate(order)}
             for query, order in zip(ids.tolist(), tree.visits(rows, tree.n_leaves), strict=True)}
    needed = np.sort([place[query][leaf] + 1 for query, leaf in zip(
        truth["query_id"].to_pylist(), tree.leaf_of(matrix(truth["embedding"])).tolist(), strict=True)])
    return int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1])


def search(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest found for each vector that ``is_query`` marks: query_id, rank, vec_id, score."""
    shared_root(vectors.sparkSession)
    vectors = usable(vectors).checkpoint()
    queries = vectors.where(is_query)
    n_queries = queries.count()
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    tree = Tree.fit(matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["embedding"]))
    most = calibrated_visits(vectors, queries, tree, k, recall)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(matrix(batch.column("embedding"))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "embedding", "leaf"])

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders = list(tree.visits(matrix(batch.column("embedding")), most, held, k + 1)) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(orders, pa.list_(pa.int64()))],
                                             names=["vec_id", "embedding", "leaves"])

    by_leaf = vectors.mapInArrow(filed, "vec_id bigint, embedding array<float>, leaf bigint").checkpoint()
    sizes = by_leaf.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("cells"))
    held = np.zeros(tree.n_leaves, np.int64)
    for row in by_leaf.groupBy("leaf").count().collect():
        held[row["leaf"]] = row["count"]
    groups = -(-n_queries * most // (tree.n_leaves * CELL))  # of queries that meet one cell
    cells = (by_leaf.join(F.broadcast(sizes), "leaf")  # at most one row per leaf of the sample's tree
             .withColumn("cell", F.pmod(F.xxhash64("vec_id"), "cells").cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    visits = (queries.mapInArrow(visiting, "vec_id bigint, embedding array<float>, leaves array<bigint>")
              .withColumn("leaf", F.explode("leaves")).join(F.broadcast(sizes), "leaf")
              .withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")))
    key, columns = ["leaf", "cell", "part"], ["leaf", "cell", "part", "vec_id", "embedding"]

    def met(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return pa.Table.from_batches([best_of(asked["vec_id"].to_numpy(), matrix(asked["embedding"]),
                                              there["vec_id"].to_numpy(), matrix(there["embedding"]), k)])

    found = (visits.select(columns).groupBy(key).cogroup(cells.select(columns).groupBy(key)).applyInArrow(met, FOUND))
    return nearest_first(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all of them."""
    return search(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
