"""Helpers that the text operators share: words, stored steps and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctflow.session import new_work_dir

#: Words are runs of anything but these six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"

#: Bits of the order key that name a bucket in ``running_total``.
BUCKET_BITS = 12


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark knows their
    size, which lets it choose joins by what is really there.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null text or one without words."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(F.length(bare) == 0, F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN, -1))


def null_safe_key(*columns: str) -> Column:
    """One string that is equal exactly where all ``columns`` are, nulls included."""
    return F.to_json(F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(columns)]))


def running_total(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` that come before.

    ``order`` is a long that spreads evenly (a hash); equal ones must not occur within a
    group unless their sequence is of no matter.  A group is cut into 4,096 buckets along
    the order.  Only bucket totals are summed across a whole group, so a group that holds a
    large part of all rows is still spread over many tasks.
    """
    bucket = F.shiftrightunsigned(F.col(order), 64 - BUCKET_BITS)
    rows = df.withColumn("_bucket", bucket)
    totals = rows.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(before, [group, "_bucket"])
        .withColumn(out, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_bucket", "_before")
    )
