"""The trailing-window engine on rows built by the tests, including skewed and edge cases."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.operators.features import enrich_in_event_order
from acctflow.operators.trailing import result_col, trailing_sums

T0 = dt.datetime(2024, 7, 1, 12, 0, 0)


def ops_frame(spark, rows):
    schema = "seq long, id string, montant double, sign string, accountNumber string, libelle string, date timestamp, fraude boolean"
    return spark.createDataFrame(rows, schema)


def row(seq, id_, acct, sign, amount, seconds):
    return (seq, id_, amount, sign, acct, "label", T0 + dt.timedelta(seconds=seconds), False)


def by_seq(df):
    return {r["seq"]: r for r in df.collect()}


@pytest.mark.parametrize("hot_rows", [0, 1_000_000], ids=["chunked", "whole-key"])
def test_boundaries_are_inclusive(spark, hot_rows):
    rows, seq = [], 0
    for hname, h in S.HORIZONS:
        for gap, acct in ((h - 1, f"{hname}-a"), (h, f"{hname}-b"), (h + 1, f"{hname}-c")):
            rows.append(row(seq, f"x{seq}", acct, "DEBIT", 1.0, 0))
            rows.append(row(seq + 1, f"x{seq + 1}", acct, "DEBIT", 1.0, gap))
            seq += 2
    out = by_seq(enrich_in_event_order(ops_frame(spark, rows), min_hot_rows=hot_rows))
    seq = 0
    for hname, _ in S.HORIZONS:
        col = S.debit_count_col(hname)
        assert [out[seq + 1][col], out[seq + 3][col], out[seq + 5][col]] == [2, 2, 1], hname
        seq += 6


@pytest.mark.parametrize("hot_rows", [0, 1_000_000], ids=["chunked", "whole-key"])
def test_golden_sequence_in_event_order(spark, hot_rows):
    # Rows 1 to 9 of the golden sequence: ties, unknown signs, a second account, no account.
    rows = [row(1, "a1", "A", "DEBIT", 100.0, 0), row(2, "a2", "A", "CREDIT", 50.0, 30),
            row(3, "a3", "A", "DEBIT", 25.5, 60), row(4, "a4", "A", "DEBIT", 10.0, 60),
            row(5, "a5", "A", "DEBIT", 1.0, 61), row(6, "a6", "A", "debit", 7.0, 70),
            row(7, "a7", "A", "CREDIT", 5.0, 80), row(8, "b1", "B", "DEBIT", 9.0, 80),
            row(9, "n1", None, "DEBIT", 3.0, 80)]
    out = by_seq(enrich_in_event_order(ops_frame(spark, rows), min_hot_rows=hot_rows))
    expected_1m = {1: (1, 1, 0, 100.0), 2: (2, 1, 1, 0.0), 3: (3, 2, 1, 125.5), 4: (4, 3, 1, 135.5),
                   5: (4, 3, 1, 36.5), 6: (4, 3, 1, 0.0), 7: (6, 3, 2, 0.0), 8: (1, 1, 0, 9.0), 9: (0, 0, 0, 0.0)}
    expected_5m = {1: (1, 1, 0, 100.0), 2: (2, 1, 1, 0.0), 3: (3, 2, 1, 125.5), 4: (4, 3, 1, 135.5),
                   5: (5, 4, 1, 136.5), 6: (5, 4, 1, 0.0), 7: (7, 4, 2, 0.0), 8: (1, 1, 0, 9.0), 9: (0, 0, 0, 0.0)}
    for seq, exp in expected_1m.items():
        r = out[seq]
        assert (r["operationsCountLast1Min"], r["debitCountLast1Min"], r["creditCountLast1Min"],
                r["debitSumLast1Min"]) == exp, seq
    for seq, exp in expected_5m.items():
        r = out[seq]
        assert (r["operationsCountLast5Min"], r["debitCountLast5Min"], r["creditCountLast5Min"],
                r["debitSumLast5Min"]) == exp, seq


def test_hot_account_split_into_chunks(spark):
    # One account, 10,000 rows a minute apart, alternating debit and credit.
    rows = [row(i, f"h{i}", "HOT", "DEBIT" if i % 2 == 0 else "CREDIT", 1.0, 60 * i) for i in range(10000)]
    rows += [row(20000 + i, f"c{i}", f"COLD{i % 7}", "DEBIT", 1.0, 60 * i) for i in range(100)]
    # With a threshold of 1,000 rows the busy account is split into hourly chunks.
    out = enrich_in_event_order(ops_frame(spark, rows), min_hot_rows=1000).filter("seq = 9999").collect()[0]
    assert out["operationsCountLast1Min"] == 2
    assert out["operationCountLast24h"] == 1441


def test_non_finite_amounts(spark):
    rows = [row(1, "n", "A", "DEBIT", float("nan"), 0), row(2, "f", "A", "DEBIT", 2.0, 120)]
    out = by_seq(enrich_in_event_order(ops_frame(spark, rows)))
    assert out[2]["debitSumLast1Min"] == 2.0
    assert out[2]["debitSumLast5Min"] != out[2]["debitSumLast5Min"]


def test_null_ids_count_in_sums_not_counts(spark):
    rows = [row(1, None, "A", "DEBIT", 1.0, 0), row(2, None, "A", "DEBIT", 2.0, 10), row(3, "z", "A", "DEBIT", 4.0, 20)]
    out = by_seq(enrich_in_event_order(ops_frame(spark, rows)))
    assert out[3]["debitCountLast1Min"] == 1
    assert out[3]["debitSumLast1Min"] == 7.0


@pytest.mark.parametrize("hot_rows", [0, 150, 1_000_000], ids=["all-chunked", "mixed", "whole-key"])
def test_generic_sums_against_brute_force(spark, hot_rows):
    import random
    rnd = random.Random(7)
    data = [(rnd.choice("AAAABC"), rnd.randrange(0, 20000), i, rnd.randrange(1, 5)) for i in range(600)]
    df = spark.createDataFrame(data, "k string, t long, o long, w long")
    horizons = [30, 100, 3600, 7200]
    out = trailing_sums(df, key="k", time="t", order="o", measures={"m": F.col("w")}, horizons=horizons,
                        chunk_size=3600, min_hot_rows=hot_rows).collect()
    for r in out:
        for i, h in enumerate(horizons):
            exp = sum(w for k, t, o, w in data
                      if k == r["k"] and r["t"] - h <= t <= r["t"] and (t, o) < (r["t"], r["o"]))
            assert r[result_col("m", i)] == exp


def test_result_ignores_input_partitioning(spark, data_dir):
    h = spark.read.parquet(f"{data_dir}/sf0.001/op_history.parquet")
    def rows(df):
        return [tuple("nan" if isinstance(v, float) and v != v else v for v in r)
                for r in df.orderBy("seq").collect()]
    assert rows(enrich_in_event_order(h)) == rows(enrich_in_event_order(h.repartition(7, "seq")))
    assert rows(enrich_in_event_order(h)) == rows(enrich_in_event_order(h, min_hot_rows=10))


def test_laws_on_sample_data(spark, data_dir):
    h = spark.read.parquet(f"{data_dir}/sf0.01/op_history.parquet")
    out = enrich_in_event_order(h).filter("accountNumber IS NOT NULL AND date IS NOT NULL")
    bad_total = out.filter(" OR ".join(
        f"{S.total_count_col(n)} < {S.debit_count_col(n)} + {S.credit_count_col(n)}" for n in S.HORIZON_NAMES))
    shrink = out.filter(" OR ".join(
        f"{S.total_count_col(a)} > {S.total_count_col(b)}" for a, b in zip(S.HORIZON_NAMES, S.HORIZON_NAMES[1:])))
    assert bad_total.count() == 0
    assert shrink.count() == 0
