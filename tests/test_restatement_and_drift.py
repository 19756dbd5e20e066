"""Replayed quarantine, restated features, unusual activity and drift on small built rows."""

import datetime as dt
import math

from acctflow import schemas as S
from acctflow.operators import anomalies, decode
from acctflow.session import ensure_utc

NOW = dt.datetime(2026, 1, 5, 10, 0, 0, 500000)


def test_harmless_faults_are_forgiven_and_others_are_not(spark):
    ensure_utc(spark)
    # Payloads made up for the test.
    good = '"id":"a","montant":5,"sign":"DEBIT","date":"2026-01-04T09:00:00"'
    cases = [
        ("[{%s}]" % good, None), ("[{%s},{}]" % good, "malformed"), ("[[{%s}]]" % good, "malformed"), ("[]", "malformed"), ("[1]", "malformed"),
        ('{%s,"canal":"web"}' % good, None), ('{%s,"Montant":7}' % good, "unknown_key"), ('[{"id":"b","canal":1}]', None),
        ('{"id":"c","date":null}', None), ('{"id":"d","montant":"abc"}', "bad_value"), ("null", "null_payload"), ("{", "malformed"),
    ]
    rows = [(None, bytearray(text.encode()), "t", 0, i, NOW, 0) for i, (text, _) in enumerate(cases)]
    out = decode.parse_operation_messages(spark.createDataFrame(rows, S.TOPIC_SCHEMA), forgiving=True).orderBy("offset").drop("payload").collect()
    assert [r["reason"] for r in out] == [reason for _, reason in cases]
    assert out[0]["montant"] == out[5]["montant"] == 5.0 and out[0]["date"] == dt.datetime(2026, 1, 4, 9)
    assert out[7]["id"] == "b" and out[7]["date"] == out[8]["date"] == NOW


def test_unusual_activity_by_hand(spark):
    day = dt.datetime(2026, 1, 1)
    # One debit of 10 a day for 40 days, then one of 60, one of NaN, and a credit.
    rows = [(i, "A", day + dt.timedelta(days=i), "DEBIT", 10.0) for i in range(40)]
    rows += [(40, "A", day + dt.timedelta(days=40), "DEBIT", 60.0), (41, "A", day + dt.timedelta(days=40), "DEBIT", math.nan),
             (42, "A", day + dt.timedelta(days=40), "CREDIT", 60.0), (43, "B", day, "DEBIT", 1e9)]
    df = spark.createDataFrame(rows, "seq long, accountNumber string, date timestamp, sign string, x double")
    df = df.selectExpr("*", *[f"1L AS {c}" for c in anomalies.COUNTS], *[f"x AS {c}" for c in anomalies.SUMS])
    out = anomalies.above_usual(df, 30, 5.0).collect()
    # The operation of exactly 24 hours before is no part of the baseline.
    assert {(r["seq"], r["feature"], r["value"], r["usual"], r["n_baseline"]) for r in out} == {(40, c, 60.0, 10.0, 39) for c in anomalies.SUMS}


def test_restated_features_follow_event_order(spark, data_dir):
    from acctflow.plans import operations as ops
    folder = f"{data_dir}/sf0.001"
    got = {(r["partition"], r["offset"]): r for r in ops.feature_restatement_job(spark, folder).collect()}
    before = {(r["partition"], r["offset"]): r for r in ops.write_enriched_table(spark, folder).collect()}
    assert set(got) == set(before)
    docs = ops.arrived_documents(spark, folder, "id", "sign", "accountNumber", "date").collect()
    for key, r in got.items():
        own = (r["date"], next(tuple(d[k] for k in ops.ARRIVAL_KEYS) for d in docs if d["_src"] == 1 and (d["_a2"], d["_a3"]) == key))
        month = [d for d in docs if d["accountNumber"] == r["accountNumber"] and d["id"] is not None and d["date"] is not None
                 and r["date"] - dt.timedelta(days=30) <= d["date"] and (d["date"], tuple(d[k] for k in ops.ARRIVAL_KEYS)) < own]
        if r["accountNumber"] is not None:
            assert r["operationCountLast1Month"] - len(month) in (0, 1), key
        else:
            assert r["operationCountLast1Month"] == 0
        changed = any(r[c] != before[key][c] and not (r[c] != r[c] and before[key][c] != before[key][c]) for c in S.FEATURE_COLS)
        assert r["stale"] == changed, key
