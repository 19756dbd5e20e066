"""Approximate summaries of the operation stream with bounded error.

* distinct accounts per day: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, so estimates stay well within 5% of the exact count;
* amount quantiles per sign: Greenwald-Khanna (``percentile_approx``) with accuracy
  10 000, i.e. a rank error of at most n / 10 000;
* heavy accounts: counts per account are a partial aggregation (one row per account
  and input partition crosses the network), which is already cheaper than a sketch
  and gives exact counts, then the accounts at or above the share threshold are kept.
All three merge partial states map-side; no group is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.functions.money import is_finite

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_accounts_per_day(ops: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (ops.filter(F.col("date").isNotNull())
            .groupBy(F.to_date("date").alias("day"))
            .agg(F.approx_count_distinct("accountNumber", rsd=rsd).cast("long").alias("approx_accounts")))


def approx_amount_quantiles(ops: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_sign = (ops.filter(F.col("sign").isin(S.DEBIT, S.CREDIT) & is_finite(F.col("montant")))
                .groupBy("sign")
                .agg(F.percentile_approx("montant", qs, accuracy).alias("values")))
    return per_sign.select("sign", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))))


def heavy_accounts(ops: DataFrame, share: float = 0.01) -> DataFrame:
    counts = ops.groupBy("accountNumber").agg(F.count(F.lit(1)).alias("est_count"))
    # N is a scalar subquery: evaluated once and compared as a constant, no join needed.
    total = ops.select(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("accountNumber").isNotNull() & (F.col("est_count") >= F.lit(share) * total))
            .select("accountNumber", "est_count"))
