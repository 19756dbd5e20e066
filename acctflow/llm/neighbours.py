"""Approximate nearest neighbours by partitions that a classifier has learned."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.common import stored

#: Vectors that the partitions are learned from, and the fewest of them in a partition.
SAMPLE = 8192
LEAST_IN_PARTITION = 200
PARTITIONS = 32
#: Share of a query's neighbours that the partitions it looks into should hold.  Where the
#: vectors have clear clusters, a few partitions do; without any, most are needed.
WANTED_SHARE = 0.95
#: Neighbours of a vector in the graph.
GRAPH_NEIGHBOURS = 12

#: Vectors, and queries, that one task compares at a time, on average.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k other vectors with the largest inner product, for each."""
    out = np.empty((len(vectors), k), dtype=np.int64)
    for at in range(0, len(vectors), 512):
        scores = vectors[at:at + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at:at + 512] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def halve(graph: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Split a graph into equal halves that cut few of its links.

    Values are smoothed along the links until they differ between loosely linked regions, and
    the median divides them.  Then nodes that have most neighbours on the other side change
    places in pairs.
    """
    n = len(graph)
    value = random.normal(size=n)
    weight = 1.0 + np.bincount(graph.ravel(), minlength=n)
    for _ in range(60):
        spread = np.bincount(graph.ravel(), weights=np.repeat(value, graph.shape[1]), minlength=n)
        value = (value + value[graph].mean(axis=1) + (value + spread) / weight) / 3
        value -= value.mean()
        value /= np.linalg.norm(value) or 1.0
    side = np.zeros(n, dtype=bool)
    side[np.argsort(value, kind="stable")[n // 2:]] = True
    for _ in range(10):
        gain = (side[graph] != side[:, None]).sum(axis=1) - graph.shape[1] / 2
        low, high = (np.flatnonzero((side == s) & (gain > 0)) for s in (False, True))
        count = min(len(low), len(high)) // 2
        if not count:
            break
        for nodes in (low, high):
            side[nodes[np.argsort(-gain[nodes], kind="stable")[:count]]] ^= True
    return side


def balanced_partitions(graph: np.ndarray, parts: int) -> np.ndarray:
    """Halve the graph again and again; ``parts`` is a power of two."""
    random, label = np.random.default_rng(11), np.zeros(len(graph), dtype=np.int64)
    for level in range(parts.bit_length() - 1):
        for part in range(1 << level):
            nodes = np.flatnonzero(label == part)
            place = np.full(len(graph), -1)
            place[nodes] = np.arange(len(nodes))
            # Links that leave the part lead back to the node itself.
            inner = np.where(place[graph[nodes]] < 0, np.arange(len(nodes))[:, None], place[graph[nodes]])
            label[nodes] = part + (halve(inner, random).astype(np.int64) << level)
    return label


@dataclass
class Router:
    """A network with one hidden layer that tells in which partitions a vector's neighbours are."""

    hidden: np.ndarray
    out: np.ndarray

    def shares(self, vectors: np.ndarray) -> np.ndarray:
        return softmax(with_one(np.maximum(with_one(vectors) @ self.hidden, 0)) @ self.out)

    def partitions(self, vectors: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """Most probable partitions of each vector until they hold the ``wanted`` share, at
        least one: the vectors' positions and the partitions."""
        shares = self.shares(vectors)
        order = np.argsort(-shares, axis=1, kind="stable")
        ranked = np.take_along_axis(shares, order, axis=1)
        at, rank = np.nonzero(np.cumsum(ranked, axis=1) - ranked < max(wanted, 1e-9))
        return at, order[at, rank]


def softmax(scores: np.ndarray) -> np.ndarray:
    share = np.exp(scores - scores.max(axis=1, keepdims=True))
    return share / share.sum(axis=1, keepdims=True)


def with_one(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([rows, np.ones((len(rows), 1), dtype=rows.dtype)], axis=1)


def learn(vectors: np.ndarray, parts: int, epochs: int = 40, width: int = 128) -> Router:
    """Partition the neighbour graph of ``vectors`` and fit a router to where neighbours lie."""
    random, size = np.random.default_rng(5), np.sqrt((vectors ** 2).sum(axis=1).mean())
    router = Router(random.normal(size=(vectors.shape[1] + 1, width)) / size, np.zeros((width + 1, parts)))
    if parts == 1:
        return router
    graph = neighbour_graph(vectors, GRAPH_NEIGHBOURS)
    label = balanced_partitions(graph, parts)
    wanted = np.zeros((len(vectors), parts))
    for column in (label, *label[graph].T):
        wanted[np.arange(len(vectors)), column] += 1 / (GRAPH_NEIGHBOURS + 1)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (router.hidden, router.out)]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(vectors))
        for at in range(0, len(order), 256):
            some, step = order[at:at + 256], step + 1
            inner = np.maximum(with_one(vectors[some]) @ router.hidden, 0)
            wrong = (softmax(with_one(inner) @ router.out) - wanted[some]) / len(some)
            slopes = with_one(vectors[some]).T @ ((wrong @ router.out[:-1].T) * (inner > 0)), with_one(inner).T @ wrong
            for weights, slope, (mean, square) in zip((router.hidden, router.out), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                weights -= 0.003 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return router


def stacked(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def routed(rows: DataFrame, router: Router, wanted: float) -> DataFrame:
    """Repeat each vector for each partition it is sent to: one if ``wanted`` is 0, all if it is over 1."""
    shared = rows.sparkSession.sparkContext.broadcast(router)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at, part = shared.value.partitions(stacked(batch.column(1)), wanted)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, pa.array(part.astype(np.int32))], names=["_id", "_v", "_part"])

    return rows.mapInArrow(run, "_id long, _v array<double>, _part int")


def best_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best of a block, compared exactly; equal vectors get equal scores."""
    out = []
    if len(queries) and len(vectors):
        ids, points = vectors["_id"].to_numpy(), np.stack(vectors["_v"])
        for at in range(0, len(queries), 256):
            some = queries.iloc[at:at + 256]
            asked = np.stack(some["_v"])
            rough = asked @ points.T
            cut = np.partition(rough, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
            slack = 1e-9 * (1 + np.abs(rough).max(axis=1))
            for query, vector, near in zip(some["_id"], asked, rough >= (cut - slack)[:, None]):
                near &= ids != query
                scores = (points[near] * vector).sum(axis=1)
                order = np.lexsort((ids[near], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][order], "score": scores[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search(queries: DataFrame, index: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """Compare routed queries with the vectors of their partitions, in blocks of bounded size."""
    blocks = F.greatest(F.ceil(F.col("_size") / BLOCK_VECTORS), F.lit(1)).cast("int")
    asks = queries.groupBy("_part").agg(F.count("*").alias("_asks"))
    plan = stored(sizes.join(asks, "_part").select("_part", blocks.alias("_blocks"), F.greatest(F.ceil(F.col("_asks") / BLOCK_QUERIES), F.lit(1)).cast("int").alias("_turns")), "ann-blocks")
    own = lambda n: F.pmod(F.xxhash64("_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(plan, "_part").withColumn("_turn", own("_turns")).withColumn("_block", each("_blocks"))
    right = index.join(plan, "_part").withColumn("_block", own("_blocks")).withColumn("_turn", each("_turns"))
    key = ["_part", "_block", "_turn"]
    found = left.select(*key, "_id", "_v").groupBy(*key).cogroup(right.select(*key, "_id", "_v").groupBy(*key)).applyInPandas(
        lambda queries, vectors: best_in_block(queries, vectors, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int, wanted_share: float = WANTED_SHARE) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score: the ``k`` largest inner products found.

    Partitions are learned from up to SAMPLE vectors, chosen by their ids' hashes.  Every
    vector is filed in its most probable partition, and a query is compared with all vectors
    in the most probable ones, which together should hold ``wanted_share`` of its neighbours.  Queries that find fewer than ``k`` there are
    compared with all vectors.  A query doesn't find its own id; ties go to smaller ids.
    Vectors that are null or zero, hold a null or non-finite component, or have another length
    than most take no part.  Ids are integers and don't repeat.
    """
    bad = F.exists("_v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast("array<double>").alias("_v"), F.coalesce(is_query, F.lit(False)).alias("_query"))
    rows = stored(rows.where(~bad & F.exists("_v", lambda x: x != 0)), "ann-vectors")
    usual = rows.groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return rows.select(F.col("_id").alias("query_id"), F.lit(1).alias("rank"), F.col("_id").alias("vec_id"), F.lit(0.0).alias("score"))
    rows = rows.where(F.size("_v") == usual["n"])

    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("_id")).limit(SAMPLE).select("_v").collect()])
    parts = 1 << max(0, min(PARTITIONS, len(sample) // LEAST_IN_PARTITION).bit_length() - 1)
    router = learn(sample, parts)
    index = stored(routed(rows.select("_id", "_v"), router, 0.0), "ann-index")
    sizes = index.groupBy("_part").agg(F.count("*").alias("_size"))
    asked = rows.where("_query").select("_id", "_v")
    found = stored(search(routed(asked, router, wanted_share), index, sizes, k), "ann-found")
    if parts == 1:
        return found
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("_id"))
    short = asked.join(full, "_id", "left_anti")
    return found.join(full.withColumnRenamed("_id", "query_id"), "query_id", "left_semi").unionByName(search(routed(short, router, 2.0), index, sizes, k))
