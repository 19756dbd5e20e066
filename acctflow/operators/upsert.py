"""Resolving document versions: each id keeps its newest write.

A document table keyed by id is an upsert log: a repeated id replaces the whole
document, while writes without an id each become a document of their own.  Versions
are resolved with one grouped ``max_by`` (partial aggregation runs map-side, so a hot id
never gathers more than one row per input partition), not with a window sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Newest row per non-null ``key`` by the ``order`` columns; rows with a null key all kept."""
    cols = df.columns
    rank = F.struct(*[F.col(c) for c in order])
    # A row without a key is a group of its own, so that ``df`` is computed once for both kinds.
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    return (df.withColumn("_alone", alone)
            .groupBy(key, "_alone")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_row"))
            .select("_row.*"))


def upsert_by_id(history: DataFrame) -> DataFrame:
    """Stored operation versions resolved: highest ``seq`` per id, every null-id row kept."""
    return latest_by_key(history, "id", ["seq"])
