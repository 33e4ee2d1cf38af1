"""Nearest neighbours of vectors by inner product, with a vantage-point tree for each shard.

Vectors are dealt over shards of bounded size. Each shard's tree splits its
vectors again and again by their distance from one of them, the vantage point,
down to small leaves. A query that is further from a branch than from its best
answers so far skips it: the triangle inequality says that nothing there is
nearer. In many dimensions that alone skips little, so the distance to a branch
may be multiplied by ``factor`` first. Factor one gives exact results.

The largest inner product becomes the least distance if each vector gets one
more component that brings all of a shard to the same norm. Equal vectors
stand in the tree once, with all their ids.

The index is a table with a row for each shard, so it can be stored and
searched often. Queries are taken in blocks of bounded size; all of a block go
down a tree side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.blocks import best, blocks, hashed, ordered
from rxledger.session import materialize

MOST_FOUND = 20
#: Distances to branches are multiplied by this. On vectors of 4 to 64 effective dimensions and of uneven length, 1.5 found over 95% of the true neighbours.
FACTOR = 1.5
SHARD_ROWS, LEAF_ROWS = 1 << 13, 64
#: Vector components of the queries that are sent to the executors at once.
BLOCK_COMPONENTS = 4 << 20

NODE = np.dtype([(c, "i4") for c in ("low", "high", "left", "right", "vantage")] + [(c, "f8") for c in ("left_far", "right_near", "right_far")])
INDEX = "dims int, shard int, kind string, vectors binary, nodes binary, ids binary, ids_at binary"


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    return F.coalesce(F.expr(f"exists({vector}, x -> x <> 0) and forall({vector}, x -> x is not null and abs(x) < double('infinity'))"), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(-1, dims)


def lifted(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with one more component, so that all have the norm of the longest; and this norm."""
    square = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(square.max() - square)]), float(np.sqrt(square.max()))


def distance(product: np.ndarray, norm: float) -> np.ndarray:
    """The distance of two vectors of the same norm that have this inner product."""
    return np.sqrt(np.maximum(0, 2 * norm * norm - 2 * product))


def grow(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the vectors in the tree, and its nodes; a leaf has no ``left``."""
    points, norm = lifted(vectors.astype(float))
    order, nodes, k = np.arange(len(points)), [[0, len(points), -1, -1, 0, 0, 0, 0]], 0
    while k < len(nodes):
        low, high = nodes[k][:2]
        if high - low > LEAF_ROWS:
            own = order[low:high]
            away = distance(points[own] @ points[own[(high - low) // 2]], norm)
            vantage, middle = own[(high - low) // 2], (high - low) // 2
            split = np.argpartition(away, middle)
            order[low:high] = own[split]
            far = away[split[middle:]]
            nodes[k][2:] = len(nodes), len(nodes) + 1, vantage, away[split[:middle]].max(), far.min(), far.max()
            nodes += [[low, low + middle, -1, -1, 0, 0, 0, 0], [low + middle, high, -1, -1, 0, 0, 0, 0]]
        k += 1
    place = np.empty_like(order)
    place[order] = np.arange(order.size)
    nodes = np.array([tuple(n) for n in nodes], NODE)
    nodes["vantage"] = place[nodes["vantage"]]
    return order, nodes


def _planted(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    dims, shard = (k.as_py() for k in key)
    vectors = matrix(rows.column("vector"), dims)
    different, group = np.unique(vectors, axis=0, return_inverse=True)
    order, nodes = grow(different)
    place = np.empty_like(order)
    place[order] = np.arange(order.size)
    at = place[group.reshape(-1)]
    ids = np.asarray(rows.column("vec_id"))
    by_id = np.lexsort((ids, at))
    blobs = different[order], nodes, ids[by_id], np.searchsorted(at[by_id], np.arange(order.size + 1))
    return pa.table([[dims], [shard], [vectors.dtype.str], *([b.tobytes()] for b in blobs)],
                    pa.schema([("dims", pa.int32()), ("shard", pa.int32()), ("kind", pa.string()), *((c, pa.binary()) for c in ("vectors", "nodes", "ids", "ids_at"))]))


def build_index(vectors: DataFrame, vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard with its tree. ``vectors`` has ``vec_id`` and the vectors in column ``vector``.

    Rows without an id, and vectors that are null, zero or hold a null or
    a component that is not finite, are left out. Vectors of different length are never compared.
    """
    rows = vectors.where(usable(vector) & F.col("vec_id").isNotNull()).select("vec_id", F.col(vector).alias("vector"), F.size(vector).alias("dims"))
    shards = max(1, -(-rows.count() // shard_rows))
    return rows.groupBy("dims", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")).applyInArrow(_planted, INDEX)


class Search:
    """The answers so far of a block of queries with equally many dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int, factor: float):
        self.ids, self.vectors, self.most, self.factor = ids, vectors.astype(float), most, factor
        self.norm = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.least = np.full(len(ids), -np.inf)

    def product(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The inner product of each query with the vector beside it, summed in the order of the components."""
        total = np.zeros(len(query))
        for c in range(vectors.shape[1]):
            total += self.vectors[query, c] * vectors[:, c]
        return total

    def scan(self, leaf: slice, query: np.ndarray) -> None:
        """Takes the vectors of a leaf into the queries' answers."""
        rough = self.vectors[query] @ self.tree[leaf].T
        row, column = np.nonzero(rough >= (self.bound(query) - 1e-9 * self.norm[query] * self.longest)[:, None])
        if not row.size:
            return
        some, row = np.unique(row, return_inverse=True)
        score = np.full((some.size, rough.shape[1]), -np.inf)
        score[row, column] = self.product(query[some][row], self.tree[leaf][column])
        query = query[some]
        score = np.concatenate([self.score[query], score], 1)
        at = np.concatenate([self.at[query], np.broadcast_to(np.arange(leaf.start, leaf.stop), (query.size, leaf.stop - leaf.start))], 1)
        first = np.lexsort((self.first_id[at], -score))[:, : self.most + 1]
        self.score[query], self.at[query] = np.take_along_axis(score, first, 1), np.take_along_axis(at, first, 1)

    def bound(self, query: np.ndarray) -> np.ndarray:
        """The least score that can still matter."""
        return np.maximum(self.least[query], self.score[query, -1])

    def reach(self, query: np.ndarray) -> np.ndarray:
        """How far from a query, brought to the shard's norm, vectors can still matter."""
        return distance(np.maximum(self.bound(query), -self.norm[query] * self.longest) * self.longest / self.norm[query], self.longest) + 1e-6 * self.longest

    def shard(self, tree: np.ndarray, nodes: np.ndarray, ids: np.ndarray, ids_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Finds the best rows of one shard: places of queries, ids and scores."""
        self.tree, self.first_id = tree.astype(float), ids[ids_at[:-1]]
        self.longest = lifted(self.tree)[1]
        self.score, self.at = np.full((self.ids.size, self.most + 1), -np.inf), np.zeros((self.ids.size, self.most + 1), np.int64)
        away = lambda node, query: distance(self.vectors[query] @ self.tree[node["vantage"]] * self.longest / self.norm[query], self.longest)

        own = np.zeros(self.ids.size, np.int64)
        todo = [(0, np.arange(self.ids.size))]
        while todo:
            k, query = todo.pop()
            node = nodes[k]
            if node["left"] < 0:
                own[query] = k
                self.scan(slice(node["low"], node["high"]), query)
            else:
                near = away(node, query) <= node["right_near"]
                todo += [(k, q) for k, q in ((node["left"], query[near]), (node["right"], query[~near])) if q.size]
        todo = [(0, np.arange(self.ids.size), np.zeros(self.ids.size))]
        while todo:
            k, query, gap = todo.pop()
            node = nodes[k]
            open_ = (self.factor * gap <= self.reach(query)) & (own[query] != k)
            query, gap = query[open_], gap[open_]
            if not query.size:
                continue
            if node["left"] < 0:
                self.scan(slice(node["low"], node["high"]), query)
            else:
                d = away(node, query)
                beyond = np.maximum(node["right_near"] - d, d - node["right_far"])
                todo += [(node["right"], query, np.maximum(gap, beyond)), (node["left"], query, np.maximum(gap, d - node["left_far"]))]

        query, slot = np.nonzero(self.score > -np.inf)
        at, score = self.at[query, slot], self.score[query, slot]
        copies = np.minimum(np.diff(ids_at)[at], self.most + 1)
        place = np.arange(copies.sum()) - np.repeat(copies.cumsum() - copies, copies)
        query, score, found = np.repeat(query, copies), np.repeat(score, copies), ids[np.repeat(ids_at[at], copies) + place]
        other = (found != self.ids[query]) & (score >= self.least[query])
        query, score, found = query[other], score[other], found[other]
        order, place = ordered(query, -score, found)
        order, place = order[place < self.most], place[place < self.most]
        last = order[place == self.most - 1]
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        return query[order], found[order], score[order]


def _answers(shards: Iterator[pa.RecordBatch], block: dict[int, tuple[np.ndarray, np.ndarray]], most: int, factor: float) -> Iterator[pa.RecordBatch]:
    searches = {dims: Search(*queries, most, factor) for dims, queries in block.items()}
    for batch in shards:
        for row in batch.to_pylist():
            search = searches.get(row["dims"])
            if search:
                query, found, score = search.shard(
                    np.frombuffer(row["vectors"], row["kind"]).reshape(-1, row["dims"]), np.frombuffer(row["nodes"], NODE),
                    np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ids_at"], np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(search.ids[query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])


def nearest(index: DataFrame, queries: DataFrame, vector: str = "embedding", most: int = MOST_FOUND, factor: float = FACTOR, block_components: int = BLOCK_COMPONENTS) -> DataFrame:
    """The indexed vectors with the largest inner product with each query: ``query_id, rank, vec_id, score``.

    ``index`` should be stored. ``queries`` has ``vec_id`` and the vectors; an
    indexed row with a query's id isn't its answer. Equal scores come by
    ascending id. Queries that ``build_index`` would leave out get no row, and
    a repeated query counts once.
    """
    spark = index.sparkSession
    rows = queries.where(usable(vector) & F.col("vec_id").isNotNull()).select("vec_id", F.col(vector).alias("vector")).dropDuplicates(["vec_id"])
    found = []
    for held in blocks(rows, hashed("vec_id"), F.size("vector"), block_components):
        by_size: dict[int, list] = {}
        for r in held:
            by_size.setdefault(len(r["vector"]), []).append(r)
        block = spark.sparkContext.broadcast(
            {dims: (np.array([r["vec_id"] for r in own], np.int64), np.array([r["vector"] for r in own], float)) for dims, own in by_size.items()})
        answers = index.mapInArrow(lambda shards, block=block: _answers(shards, block.value, most, factor), "query_id long, vec_id long, score double")
        found.append(materialize(best(answers, "query_id", "vec_id", most), "vector_search"))
        block.unpersist()
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found).select("query_id", "rank", "vec_id", "score")
