"""Importance resampling: draw the documents that look most like a target collection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.common import stored
from acctflow.llm.plain_words import plain_words

#: Runs of up to three words are counted by the remainder of their checksum.
BUCKETS = 10_000

#: Sorting goes by digits of so many bits, and by blocks of 2 ** BLOCK_BITS places.
DIGIT_BITS = 12
BLOCK_BITS = 16


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """Buckets of all runs of one, two and three words.

    A checksum can be carried on, so each run needs only the bytes of its last word.
    """
    following = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, following[1:], one))
    three = list(map(crc32, following[2:], two))
    return np.array(one + two + three, dtype=np.uint32) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(plain_words(text.as_py())), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    parts = texts.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket long, n long")
    sums = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[sums["bucket"].to_numpy(dtype=np.int64)] = sums["n"].to_numpy(dtype=np.int64)
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket: thousandths of the log of how much more often the target has its features."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def feature_weights(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """Turn ``rows`` (_id, _text) into _id, _words, n_features and weight, the sum of the features' gains."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for text in batch.column(1):
                own = plain_words(text.as_py())
                buckets = feature_buckets(own)
                words.append(len(own))
                features.append(len(buckets))
                weights.append(int(gains[buckets].sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (words, features, weights))], names=["_id", "_words", "n_features", "weight"])

    return rows.mapInArrow(run, "_id long, _words long, n_features long, weight long")


def luck(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on id and seed alone.

    The rows with the greatest sums of log weight and such a variate are a draw without
    replacement in which each row's chance follows its weight.
    """
    bits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((bits + 0.5) / 4294967296)))


def sorted_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add _place: each row's place, from 0, when sorted by ``keys`` (longs, none null, the first counts most).

    A radix sort from the least digit up.  Each pass is a stable counting sort: rows are counted
    by digit and block of places; sums of these counts over all lesser digits and earlier blocks
    tell where each block's rows with a digit go.  No task sees more than a block, however
    often a value occurs, and each pass is written, so that a lost executor repeats one at most.
    """
    ends = rows.agg(*[end(F.col(k)) for k in keys for end in (F.min, F.max)]).first()
    at = F.monotonically_increasing_id()
    rows = stored(rows.withColumn("_place", at).withColumn("_block", F.shiftright("_place", 33)), "sort-rows")
    for n, key in reversed(list(enumerate(keys))):
        low, high = ends[2 * n] or 0, ends[2 * n + 1] or 0
        # Ranges wider than a long are sorted by all 64 bits, with the sign turned.
        wide = high - low >= 1 << 63
        value, bits = (F.col(key).bitwiseXOR(F.lit(-(1 << 63))), 64) if wide else (F.col(key) - F.lit(low), (high - low).bit_length())
        for shift in range(0, bits, DIGIT_BITS):
            digit = F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            rows = stored(counting_pass(rows.withColumn("_digit", digit)), "sort-pass")
    return rows.drop("_block") if keys else rows


def counting_pass(rows: DataFrame) -> DataFrame:
    """Move rows to their places by _digit; equal digits keep their order."""
    counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
    # At most one row for each value of a digit.
    digits = counts.groupBy("_digit").agg(F.sum("_n").alias("_all"))
    lesser = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    starts = digits.select("_digit", F.coalesce(F.sum("_all").over(lesser), F.lit(0)).alias("_start"))
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(starts, "_digit")
    inside = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place")) - 1
    placed = rows.withColumn("_inside", inside).join(before.select("_digit", "_block", (F.col("_start") + F.col("_before")).alias("_first")), ["_digit", "_block"])
    return placed.withColumn("_place", F.col("_first") + F.col("_inside")).withColumn("_block", F.shiftright("_place", BLOCK_BITS)).drop("_digit", "_inside", "_first")


def highest(rows: DataFrame, wanted: int) -> Column:
    """A condition that holds for the ``wanted`` rows of greatest score, and for few others."""
    low, high = rows.agg(F.min("score"), F.max("score")).first()
    if not wanted or low is None:
        return F.lit(False)
    shift = max(0, (high - low).bit_length() - DIGIT_BITS)
    step, found = F.shiftright(F.col("score") - F.lit(low), shift), 0
    for at, n in sorted(rows.where("score is not null").groupBy(step).count().collect(), reverse=True):
        found += n
        if found >= wanted:
            break
    return F.coalesce(F.col("score") >= low + (at << shift), F.lit(False))


def resample(docs: DataFrame, id_col: str, text_col: str, target: DataFrame, target_text: str, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more, by how well they fit ``target``.

    Returns every document's id, n_features, weight, score, and rank (from 1, null if not
    drawn).  Equal scores go by id.  Null and empty texts have no features and weight 0.  A row
    without an id has neither score nor rank.  Repeated rows are drawn one by one.  Other
    columns may have any names; they aren't returned.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    gains = bucket_gains(bucket_counts(rows, "_text"), bucket_counts(target, target_text))
    scored = stored(feature_weights(rows, gains).withColumn("score", F.col("weight") + luck(F.col("_id"), seed)), "resample-scores")
    able = scored.where((F.col("_words") >= min_words) & F.col("score").isNotNull())
    wanted = percent * able.count() // 100
    # Only rows that may be drawn are sorted.
    near = (F.col("_words") >= min_words) & highest(able, wanted)
    ranked = sorted_places(scored.where(near).withColumn("_down", -F.col("score")), ["_down", "_id"])
    rank = F.when(F.col("_place") < wanted, F.col("_place") + 1)
    columns = [F.col("_id").alias(id_col), "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(scored.where(~near).select(*columns, F.lit(None).cast("long").alias("rank")))
