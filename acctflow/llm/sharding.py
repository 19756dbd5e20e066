"""Shards by jump consistent hashing, with a gapless place for every row in its shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import running_total

#: A key makes about ln(shards) jumps: 14 on average for a million shards. Chains of this
#: many jumps don't occur; one would stop there, for any number of shards alike.
MAX_JUMPS = 96


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a hashed key.

    Starting at shard 0, the key jumps ahead to floor((b + 1) / u), where u in (0, 1] is
    drawn from the key and its present shard b alone; the last shard before the jump that
    leaves the range is the key's.  The chain of jumps doesn't depend on the number of
    shards, so one more shard takes 1 / (shards + 1) of the keys and moves no other.
    """
    def step(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.floor(F.least((at + 1) / draw, F.lit(float(1 << 53)))).cast("long")
        return F.when(ahead < shards, ahead).otherwise(at)

    # A key that has left the range draws the same jump again and so stays where it is.
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(max(shards, 1), MAX_JUMPS))), F.lit(0).cast("long"), step).cast("int")


def shard_rows(df: DataFrame, key: str, text: str, shards: int) -> DataFrame:
    """Return key, size, text_crc32, shard, slot and grown_shard of every row.

    ``size`` is the text's UTF-8 bytes plus 16 for the row; ``grown_shard`` is the shard
    that the row has once there is one more.  ``slot`` counts from 0 without gaps in each
    shard, in the order of the keys' hashes; repeated keys share a shard and get slots of
    their own.  A null text has no bytes (and their checksum, 0); a null key is a key like
    any other.  Other columns are not read.
    """
    rows = df.select(
        F.col(key).alias("_key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(key).alias("_hash"),
        F.lit(1).cast("long").alias("_one"),
    )
    rows = rows.withColumns({"shard": jump_shard(F.col("_hash"), shards), "grown_shard": jump_shard(F.col("_hash"), shards + 1)})
    return running_total(rows, "shard", "_hash", "_one", "slot").select(F.col("_key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")


def write_shards(df: DataFrame, assigned: DataFrame, key: str, path: str, files_per_shard: int = 8) -> None:
    """Write the rows of ``df`` to one folder for each shard, ``files_per_shard`` files in each."""
    part = F.pmod(F.xxhash64(key), F.lit(files_per_shard))
    (
        df.join(assigned.select(key, "shard"), key)
        .repartition(F.col("shard"), part)
        .write.partitionBy("shard").parquet(path)
    )
