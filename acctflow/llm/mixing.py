"""Training order for a mix of sources whose weights change while training goes on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.common import null_safe_key, running_total, stored, words_of

#: How often a text is used at most.
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Column, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source gives to the mix: (source_size, target) added to its row.

    ``sizes`` has a row for each source with source_size; ``weights`` is an expression on
    those rows.  All sources together give as many words as they hold, by weight, but none
    more than ``max_repeats`` times its own size; what is over goes to the others.

    A target is then min(cap, level * weight).  For any set of capped sources, the level at
    which the sum is right is at most the true one, so the true level is the largest over
    the sources sorted by the level that fills them.
    """
    everywhere = Window.partitionBy()
    filled = Window.orderBy("_full_at", "_key").rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.withColumn("_weight", weights.cast("double")).withColumn("_cap", max_repeats * F.col("source_size").cast("double"))
    rows = rows.withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0))) / (
        F.sum("_weight").over(everywhere) - F.coalesce(F.sum("_weight").over(filled), F.lit(0.0))
    )
    rows = rows.withColumn("_level", level).withColumn("_level", F.max("_level").over(everywhere))
    return rows.withColumn("target", F.least("_cap", F.col("_level") * F.col("_weight"))).drop("_cap", "_full_at", "_level")


def time_of(share: Column, tilt: Column) -> Column:
    """When a source has given ``share`` of its words, on a clock from 0 to 1.

    Its weight goes in a line from (1 - tilt) to (1 + tilt) times the mean.  Up to time t it
    has given (1 - tilt) * t + tilt * t**2 of its words; this is solved for t.
    """
    near = 1 - tilt
    return 2 * share / (near + F.sqrt(F.greatest(near * near + 4 * tilt * share, F.lit(0.0))))


def mix_sources(
    docs: DataFrame, id_col: str, text_col: str, source_col: str,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0), tilts: tuple[float, ...] = (-0.5, 0.25, 0.5), max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Assign each document its places in the training order.

    Sources, sorted by name with null last, take ``weights`` and ``tilts`` in turn.  Within
    a source, documents queue in the order of their ids' hashes; the queue starts over until
    the source has given its target.  Each copy's place in the source's cumulative demand
    gives the time at which it is due.

    Returns id, size (words), source_size, target, taken (words over all copies), copies: an
    array of (time, words), empty for a document that the mix doesn't reach; sorted in ranges
    of the first time.  The last copy of a source is taken only as far as the target goes.
    Documents without words take no part and get taken 0.  Reruns give the same rows.
    Equal ids queue next to each other.  Columns of other names are not read.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("_id"), null_safe_key(source_col).alias("_key"), F.col(source_col).alias("_source"),
            F.size(words_of(F.col(text_col))).cast("long").alias("size"), F.xxhash64(id_col).alias("_order"),
        ),
        "mix-sizes",
    )
    sizes = rows.groupBy("_key").agg(F.first("_source").alias("_source"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("_rank") % len(values) + 1).cast("int"))
    targets = source_targets(sizes.withColumn("_rank", rank), pick(weights), max_repeats).withColumn("_tilt", pick(tilts))
    queue = running_total(rows, "_key", "_order", "size", "_start").join(targets.drop("_source", "_weight", "_rank"), "_key")
    due = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.col("_start") + k * F.col("source_size"))
    copies = F.transform(
        F.filter(due, lambda at: (at < F.floor("target")) & (F.col("size") > 0)),
        lambda at: F.struct(
            time_of(at / F.col("target"), F.col("_tilt")).alias("time"),
            F.least(F.col("size"), F.floor("target") - at).alias("words"),
        ),
    )
    first = F.coalesce(F.get("copies", F.lit(0))["time"], F.lit(2.0))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return (
        queue.withColumn("copies", copies)
        .select(F.col("_id").alias(id_col), "size", "source_size", "target", taken.alias("taken"), "copies")
        .repartitionByRange(first, F.xxhash64(id_col)).sortWithinPartitions(first, id_col)
    )


def training_rows(docs: DataFrame, mixed: DataFrame, id_col: str) -> DataFrame:
    """The documents as training reads them: a row for each copy, sorted in ranges of time.

    A copy of which the target leaves less than half is left out; others stay whole.
    """
    due = mixed.select(F.col(id_col).alias("_id"), "size", F.explode("copies").alias("_copy")).where(2 * F.col("_copy.words") >= F.col("size"))
    return (
        docs.select(F.col(id_col).alias("_id"), F.struct("*").alias("_row"))
        .join(due.select("_id", F.col("_copy.time").alias("_due")), "_id")
        .repartitionByRange("_due", F.xxhash64("_id")).sortWithinPartitions("_due", "_id")
        .select("_row.*")
    )
