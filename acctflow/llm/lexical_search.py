"""Ranked search for words: each query's best documents, found through buckets of equally long vectors."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.common import stored
from acctflow.llm.plain_words import plain_words

#: Queries that one pass over the documents answers, about.
QUERIES = 2_000
#: Documents whose vectors are compared at a time.
ROWS = 8_192
#: The share of vectors, longest first, that gives the first limits.
FIRST = 0.05
#: What may be left of a query's length, as a share, when documents are dropped by a bound.
REST = 0.25


def impact(tf: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Millionths that a word adds to a document when found ``tf`` times; long documents need more."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * size)


@dataclass
class Queries:
    """Some queries, known by number, over the words that occur in them."""

    ids: list[int]
    words: dict[bytes, int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]
    weight: np.ndarray | None = None  # of each word

    @classmethod
    def read(cls, rows: DataFrame) -> Queries:
        ids, words, terms, counts = [], {}, [], []
        for query, text in rows.toLocalIterator():
            own = Counter(words.setdefault(w, len(words)) for w in plain_words(text))
            ids.append(query)
            terms.append(np.fromiter(own, dtype=np.int64, count=len(own)))
            counts.append(np.fromiter(own.values(), dtype=np.int64, count=len(own)))
        return cls(ids, words, terms, counts)


def word_vectors(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """Turn ``docs`` (_id, _text) into _id, _size (all words), terms (numbers of those in ``words``) and tfs."""
    kind = pa.schema([("_id", pa.int64()), ("_size", pa.int64()), ("terms", pa.list_(pa.int32())), ("tfs", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = words.get
        for batch in batches:
            sizes, terms, tfs = [], [], []
            for text in batch.column(1):
                own = plain_words(text.as_py())
                sizes.append(len(own))
                at, n = np.unique(np.array([i for i in map(find, own) if i is not None], dtype=np.int32), return_counts=True)
                terms.append(at)
                tfs.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, kind.field(2).type), pa.array(tfs, kind.field(3).type)], schema=kind)

    return docs.mapInArrow(run, "_id long, _size long, terms array<int>, tfs array<int>")


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(column)), sizes)


def with_lengths(vectors: DataFrame, weight: np.ndarray, n_docs: int, n_words: int) -> DataFrame:
    """Add the impacts and each vector's length, in which a word's weight counts once.

    A score is a sum of count * weight * impact.  The query's vector takes the root of the
    weight, and the document's vector the other root.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = 75 + 25 * batch.column(1).to_numpy() * n_docs // n_words
            (terms, row), (tfs, _) = flat(batch.column(2)), flat(batch.column(3))
            impacts = impact(tfs, size[row])
            length = np.sqrt(np.bincount(row, weights=weight[terms] * impacts.astype(float) ** 2, minlength=len(size)))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(size)))]), pa.int32()), pa.array(impacts, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), batch.column(2), lists], names=["_id", "length", "terms", "impacts"])

    return vectors.mapInArrow(run, "_id long, length double, terms array<int>, impacts array<int>")


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_buckets(vectors: DataFrame, queries: Queries, limits: np.ndarray, k: int) -> DataFrame:
    """Return _query (number), _id and score of all documents that may be among the ``k`` best of a query.

    Each partition is a bucket of vectors of about the same length, longest first.  ``limits``
    has a score for each query that ``k`` documents reach.  A query passes over the rest of a
    bucket once its own length times that of the next vector stays below its limit.  Within
    a bucket, the coordinates of the query's weightiest words are added up for all documents; what
    the other coordinates can add is bounded by the product of the lengths that are left.  The
    documents that stay are scored in whole numbers.
    """
    weight = queries.weight
    roots = np.sqrt(weight.astype(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = limits.copy()
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(queries.ids)
        factors = np.zeros(len(weight), dtype=np.int64)
        plans = []
        for terms, counts in zip(queries.terms, queries.counts):
            own = counts * roots[terms]
            order = np.argsort(-own, kind="stable")
            rest = np.sqrt(np.maximum(np.cumsum((own[order] ** 2)[::-1])[::-1], 0))
            used = int(np.searchsorted(-rest, -REST * rest[0])) if len(rest) else 0
            plans.append((terms[order[:used]], own[order[:used]], rest[0] if len(rest) else 0.0, rest[used] if used < len(rest) else 0.0))
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            ids, length = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            (terms, row), (impacts, _) = flat(batch.column(2)), flat(batch.column(3))
            begins = np.searchsorted(row, np.arange(len(ids) + 1))
            by_term = np.argsort(terms, kind="stable")
            ends = np.searchsorted(terms[by_term], np.arange(len(weight) + 1))
            rows, values = row[by_term], roots[terms[by_term]] * impacts[by_term]
            for q, (first, own, whole_length, rest) in enumerate(plans):
                # Longest first, so the vectors that can reach the limit are at the front.
                near = int(np.searchsorted(-length * whole_length * (1 + 1e-9), -limit[q], side="right"))
                if not near or not whole_length:
                    continue
                total, seen = np.zeros(len(ids)), np.zeros(len(ids))
                for term, factor in zip(first.tolist(), own.tolist()):
                    at = slice(ends[term], ends[term + 1])
                    total[rows[at]] += factor * values[at]
                    seen[rows[at]] += values[at] ** 2
                bound = total + rest * np.sqrt(np.maximum(length ** 2 * (1 + 1e-9) - seen, 0))
                stay = np.flatnonzero(bound[:near] * (1 + 1e-9) >= limit[q])
                if not len(stay):
                    continue
                factors[queries.terms[q]] = queries.counts[q] * weight[queries.terms[q]]
                sizes = begins[stay + 1] - begins[stay]
                at = np.repeat(begins[stay] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                sums = np.concatenate([[0], np.cumsum(factors[terms[at]] * impacts[at])])
                scores = sums[np.cumsum(sizes)] - sums[np.cumsum(sizes) - sizes]
                factors[queries.terms[q]] = 0
                good = scores >= max(limit[q], 1)
                found[q] = best_of(np.concatenate([found[q][0], scores[good]]), np.concatenate([found[q][1], ids[stay[good]]]), k)
                if len(found[q][0]) == k:
                    limit[q] = max(limit[q], found[q][0][-1])
        sizes = [len(scores) for scores, _ in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), sizes), pa.int32()), *(pa.array(np.concatenate([pair[i] for pair in found]), pa.int64()) for i in (1, 0))],
            names=["_query", "_id", "score"],
        )

    return vectors.mapInArrow(run, "_query int, _id long, score long")


def best_rows(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("score"), "_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def search_some(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Return _query, rank, _id and score for ``queries`` over all ``docs`` (_id, _text)."""
    vectors = stored(word_vectors(docs, queries.words), "search-words")
    n_docs, n_words = vectors.agg(F.count(F.when(F.col("_size") > 0, 1)), F.coalesce(F.sum("_size"), F.lit(0))).first()
    # One row for each word of the queries.
    held = np.zeros(len(queries.words), dtype=np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    queries.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)

    holding = vectors.where(F.size("terms") > 0)
    measured = with_lengths(holding, queries.weight, n_docs, max(n_words, 1))
    # Copies are equally long; their ids spread them over several buckets.
    buckets = stored(measured.repartitionByRange(F.desc("length"), "_id").sortWithinPartitions(F.desc("length")), "search-buckets")
    cut = (buckets.approxQuantile("length", [1 - FIRST], 0.01) or [0.0])[0]
    longest = buckets.where(F.col("length") >= cut).repartition("_id").sortWithinPartitions(F.desc("length"))
    first = stored(best_rows(search_buckets(longest, queries, np.zeros(len(queries.ids), dtype=np.int64), k), k), "search-first")
    limits = np.zeros(len(queries.ids), dtype=np.int64)
    for query, score in first.where(F.col("rank") == k).select("_query", "score").collect():
        limits[query] = score
    others = search_buckets(buckets.where(F.col("length") < cut), queries, limits, k)
    return best_rows(first.drop("rank").unionByName(others), k)


def search(docs: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_id: str, query_text: str, k: int = 20) -> DataFrame:
    """Rank all documents for each query: query id, rank (from 1), document id, score.

    A query's ``k`` best documents of a score above 0 are returned, equal scores by id.  Common words
    count little, and so do words of long documents.  Null and empty texts find nothing and
    are never found.  Queries that share an id are answered one by one; so are documents listed.
    Other columns may have any names.  Queries are taken about 2,000 at a time, each time over
    all documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    asked = queries.select(F.col(query_id).cast("long").alias("_id"), F.col(query_text).cast("binary").alias("_text"))
    blocks = -(-asked.count() // QUERIES)
    out = [spark.createDataFrame([], f"{query_id} long, rank int, {id_col} long, score long")]
    for block in range(blocks):
        some = Queries.read(asked.where(F.pmod(F.xxhash64("_id", "_text"), F.lit(blocks)) == block))
        names = spark.createDataFrame([(i, q) for i, q in enumerate(some.ids)], f"_query int, {query_id} long")
        found = search_some(rows, some, k).withColumnRenamed("_id", "_doc").join(F.broadcast(names), "_query")
        out.append(found.select(query_id, F.col("rank").cast("int").alias("rank"), F.col("_doc").alias(id_col), "score"))
    return reduce(DataFrame.unionByName, out)
