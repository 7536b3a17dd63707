"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample: a node splits its vectors at the median of their projections on the
line between two of them.  Every vector of the table is then placed in one leaf of each tree.  A query
searches all trees through one priority queue, most promising branch first, until the leaves it has reached
hold enough candidates; these are reranked by their exact distance.

Equal vectors are indexed once with their smallest ids, which are all that a result can hold.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.batches import bound_batches
from eventlens.llm.prefix import hash_order
from eventlens.session import work_path

TREES = 8
#: Most vectors that the trees are grown on.
SAMPLE = 20_000
#: Leaves of a tree.  A fixed number keeps the leaves that a query visits, and so its partial results, as many
#: for any table.
LEAVES = 64
#: Vectors in the leaves that a query searches, all trees together, as a share of the table.  Vectors without
#: clusters need a large one: in 64 dimensions 1.5 finds 0.96 to 0.99 of the nearest, in small tables as in large ones.
SHARE = 1.5
#: Vectors and queries of a leaf that one group of a task holds: larger leaves are searched in parts.
BLOCK = 20_000


class Forest:
    """Trees as flat arrays; a node below zero is a leaf."""

    def __init__(self, sample: np.ndarray, trees: int, leaf: int, seed: int = 11):
        self._random = np.random.default_rng(seed)
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[list[int]] = []
        self.sizes: list[int] = []
        self.roots = [self._grow(sample, max(leaf, 2)) for _ in range(trees)]
        self.normals = np.array(self.normals).reshape(-1, sample.shape[1])

    def _grow(self, rows: np.ndarray, leaf: int) -> int:
        if len(rows) > leaf:
            for _ in range(5):
                one, other = rows[self._random.choice(len(rows), 2, replace=False)]
                normal = one - other
                length = np.linalg.norm(normal)
                if length:
                    places = rows @ (normal / length)
                    offset = float(np.median(places))
                    left = places < offset
                    if left.any():
                        number = len(self.normals)
                        self.normals.append(normal / length)
                        self.offsets.append(offset)
                        self.children.append([0, 0])
                        self.children[number] = [self._grow(rows[left], leaf), self._grow(rows[~left], leaf)]
                        return number
        self.sizes.append(len(rows))
        return -len(self.sizes)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        out = np.empty((len(rows), len(self.roots)), dtype=np.int32)
        for tree, root in enumerate(self.roots):
            waiting = [(root, np.arange(len(rows)))]
            while waiting:
                node, members = waiting.pop()
                if node < 0 or not len(members):
                    out[members, tree] = node
                    continue
                left = rows[members] @ self.normals[node] < self.offsets[node]
                waiting += [(self.children[node][0], members[left]), (self.children[node][1], members[~left])]
        return out

    def search(self, query: np.ndarray, wanted: float) -> list[int]:
        """Leaves of all trees, most promising first, until they hold ``wanted`` vectors of the sample."""
        margins = self.normals @ query - np.array(self.offsets) if len(self.normals) else None
        queue, found, held = [(0.0, root) for root in self.roots], [], 0
        heapq.heapify(queue)
        while queue and held < wanted:
            beyond, node = heapq.heappop(queue)
            if node < 0:
                found.append(node)
                held += self.sizes[-node - 1]
                continue
            near = int(margins[node] >= 0)
            heapq.heappush(queue, (beyond, self.children[node][near]))
            heapq.heappush(queue, (max(beyond, abs(float(margins[node]))), self.children[node][1 - near]))
        return found


def _stacked(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column | str, k: int = 10, trees: int = TREES, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``vectors`` needs ``vec_id`` (a whole number) and ``embedding``; ``is_query`` is a condition on its columns.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance, in double precision), ties to
    the smaller id.  A query never finds its own id.  Rows without an id, and vectors that are null, zero, not
    finite or not of the usual length, take no part.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("embedding") == (lengths["n"] if lengths else 0))
    order = Window.partitionBy("embedding").orderBy("vec_id")
    points = (rows.select("vec_id", "embedding").distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
              .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("point", F.col("ids")[0]))
    path = work_path(spark, "neighbours")
    points.write.parquet(path)
    points = spark.read.parquet(path)
    total = points.count()
    part = min(1.0, SAMPLE / max(total, 1))
    drawn = points.filter(F.shiftrightunsigned(hash_order(13, F.col("point")), 11) < int(part * 2 ** 53)).select("embedding")
    sample = _stacked(drawn.toArrow()["embedding"].combine_chunks()) if total else np.zeros((0, 1))
    forest = spark.sparkContext.broadcast(Forest(sample, trees, len(sample) // LEAVES))
    wanted = share * total * part
    blocks = total // LEAVES // BLOCK + 1
    parts = rows.filter(is_query).count() // BLOCK + 1

    @F.arrow_udf("array<int>")
    def leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list(forest.value.leaves(_stacked(batch))), pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([forest.value.search(query, wanted) for query in _stacked(batch)], pa.list_(pa.int32()))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    def rerank(indexed: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if indexed.num_rows and queries.num_rows:
            stored = _stacked(indexed["embedding"].combine_chunks())
            for point, query in zip(queries["point"].to_pylist(), _stacked(queries["embedding"].combine_chunks())):
                scores = np.sqrt(((stored - query) ** 2).sum(axis=1))
                last = np.partition(scores, min(k, len(scores) - 1))[min(k, len(scores) - 1)]
                out += [(point, scores[row], row) for row in np.flatnonzero(scores <= last)]
        points_, scores_, rows_ = zip(*out) if out else ((), (), ())
        return pa.table({"query": pa.array(points_, pa.int64()), "score": pa.array(scores_, pa.float64()),
                         "ids": indexed["ids"].take(pa.array(rows_, pa.int64()))})

    index = points.select("ids", "embedding", F.explode(leaves("embedding")).alias("leaf"),
                          F.pmod(F.xxhash64("point"), F.lit(blocks)).alias("block")).withColumn("part", every(parts))
    asked = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    named = asked.join(spark.read.parquet(path).select("embedding", "point"), "embedding")
    probes = (named.select("point", "embedding").distinct()
              .select("point", "embedding", F.explode(searched("embedding")).alias("leaf"))
              .withColumn("block", every(blocks)).withColumn("part", F.pmod(F.xxhash64("point"), F.lit(parts))))
    close = (index.groupBy("leaf", "block", "part").cogroup(probes.groupBy("leaf", "block", "part"))
             .applyInArrow(rerank, "query long, score double, ids array<long>"))
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = (close.select("query", "score", F.explode("ids").alias("vec_id")).distinct()
             .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1))
    final = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (named.select("query_id", F.col("point").alias("query")).join(found, "query").filter("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
