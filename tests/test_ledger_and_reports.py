"""Reversal chains on built rows; sketch error bounds and reports against exact answers."""

import math

import pandas as pd
from pyspark.sql import functions as F
from acctflow.plans import operations as ops


def test_distinct_accounts_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = ops.approx_distinct_accounts_per_day(spark, folder).toPandas().set_index("day")["approx_accounts"]
    acc = ops.accepted(spark, folder)
    exact = (acc.groupBy(F.to_date("date").alias("day")).agg(F.countDistinct("accountNumber").alias("n"))
             .toPandas().set_index("day")["n"])
    assert set(approx.index) == set(exact.index)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = ops.approx_amount_quantiles(spark, folder).toPandas()
    acc = ops.accepted(spark, folder).toPandas()
    for r in got.itertuples():
        vals = sorted(v for v in acc[acc["sign"] == r.sign]["montant"] if math.isfinite(v))
        n = len(vals)
        lo = sum(v < r.value for v in vals)
        hi = sum(v <= r.value for v in vals)
        assert r.value in vals
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n, (r.sign, r.q)


def test_heavy_accounts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = ops.approx_heavy_accounts(spark, folder).toPandas().set_index("accountNumber")["est_count"]
    acc = ops.accepted(spark, folder).toPandas()
    n = len(acc)
    counts = acc["accountNumber"].value_counts()
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    for a, c in got.items():
        assert counts[a] >= 0.005 * n and abs(c - counts[a]) <= 0.001 * n


def test_top_accounts_ranking(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = ops.top_accounts_by_activity(spark, folder).toPandas()
    docs = ops.write_plain_table(spark, folder).toPandas()
    counts = docs[docs["accountNumber"].notna()].groupby("accountNumber").size().reset_index(name="n")
    expected = counts.sort_values(["n", "accountNumber"], ascending=[False, True]).head(20)
    assert list(got["accountNumber"]) == list(expected["accountNumber"])
    assert list(got["rank"]) == list(range(1, len(expected) + 1))


def test_duplicate_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = ops.duplicate_id_report(spark, folder).toPandas().set_index("id")
    hist = ops.op_history(spark, folder).toPandas()[["id"]].assign(src="h")
    msgs = ops.accepted(spark, folder).toPandas()[["id"]].assign(src="m")
    both = pd.concat([hist, msgs]).dropna(subset=["id"])
    sizes = both.groupby("id").size()
    assert set(got.index) == set(sizes[sizes >= 2].index)
