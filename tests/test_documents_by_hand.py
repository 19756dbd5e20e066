"""Documents, console lines, dates and the watermark against plain Python on the landed messages."""

import datetime as dt
import json
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.operators import decode
from acctflow.plans import operations as ops

NON_FINITE = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def by_message(df):
    return {(r["partition"], r["offset"]): r for r in df.collect()}


def payloads(spark, folder, table="op_messages"):
    """The payloads that are JSON objects, by message."""
    out = {}
    for r in spark.read.parquet(f"{folder}/{table}.parquet").select("partition", "offset", "value").collect():
        try:
            # Bare NaN is no JSON, though Python reads it.
            value = json.loads(bytes(r["value"] or b"").decode("utf-8"), parse_constant=lambda _: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if isinstance(value, dict):
            out[r["partition"], r["offset"]] = value
    return out


def same(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)


def test_event_times(spark, folder):
    got = by_message(ops.parse_event_time(spark, folder))
    want = payloads(spark, folder)
    assert set(got) == set(want)
    for key, payload in want.items():
        date, time = payload.get("date"), None
        if isinstance(date, str) and re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", date):
            try:
                time = dt.datetime.strptime(date[:19], "%Y-%m-%dT%H:%M:%S")
            except ValueError:
                pass
        elif isinstance(date, int):
            time = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=date)
        assert got[key]["event_time"] == time, payload


def test_dates_after_the_year_9999(spark):
    # Made up: the last second of 9999, the one after, and the greatest that a timestamp holds.
    times = [253402300799000, 253402300800000, 9223372036854775, 9223372036854776]
    rows = [(0, i, "bank.operations.v1", dt.datetime(2026, 1, 1), None, json.dumps({"id": "a", "date": t}).encode()) for i, t in enumerate(times)]
    messages = spark.createDataFrame(rows, "partition int, offset long, topic string, timestamp timestamp, key binary, value binary")
    out = decode.parse_event_time(messages).select("offset", F.unix_millis("event_time").alias("ms")).collect()
    assert {r["offset"]: r["ms"] for r in out} == {0: times[0], 1: times[1], 2: times[2], 3: None}


def test_strict_amounts(spark, folder):
    got = by_message(ops.decode_nonfinite(spark, folder))
    want = {key: p["montant"] for key, p in payloads(spark, folder).items() if p.get("montant") is not None}
    assert set(got) == set(want)
    for key, amount in want.items():
        value = NON_FINITE.get(amount) if isinstance(amount, str) else float(amount)
        assert same(got[key]["montant"], value) and got[key]["accepted"] == (value is not None), amount


def test_documents_decode_to_the_same_operations(spark, folder):
    rows, docs = by_message(ops.decode_operations(spark, folder)), ops.encode_documents(spark, folder)
    supplied = payloads(spark, folder)
    for key, r in by_message(docs).items():
        doc = json.loads(r["doc"])
        assert set(doc) == set(S.OPERATION_FIELDS) and len(doc) == 43
        for c in ("id", "sign", "accountNumber", "libelle", "fraude"):
            assert doc[c] == rows[key][c]
        assert same(NON_FINITE.get(doc["montant"], doc["montant"]), rows[key]["montant"])
        assert doc["date"] == rows[key]["date"].strftime("%Y-%m-%dT%H:%M:%S")
        for c in S.FEATURE_COLS:
            assert doc[c] == (supplied[key].get(c) or 0)
    again = docs.select("partition", "offset", F.lit("bank.operations.v1").alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.current_timestamp().alias("timestamp"), F.col("doc").cast("binary").alias("value"))
    back = by_message(decode.decode_operations(again))
    assert set(back) == set(rows)
    for key, r in back.items():
        assert all(same(r[c], rows[key][c]) for c in ("id", "montant", "sign", "accountNumber", "libelle", "fraude"))
        assert r["date"] == rows[key]["date"].replace(microsecond=0)


def test_console_lines_name_every_field(spark, folder):
    rows, lines = by_message(ops.decode_operations(spark, folder)), by_message(ops.console_tap(spark, folder))
    assert set(lines) == set(rows)
    for key, r in lines.items():
        assert r["line"].startswith("Transaction : ")
        for c in S.OPERATION_FIELDS:
            assert f"{c}=" in r["line"]
        for c in ("id", "sign", "accountNumber", "libelle"):
            assert f"{c}={'null' if rows[key][c] is None else rows[key][c]}" in r["line"]


def test_watermark_and_late_rows(spark, folder):
    messages = sorted(ops.accepted(spark, folder).collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    got, greatest, late = by_message(ops.event_time_watermark(spark, folder)), None, set()
    assert len(got) == len(messages)
    for m in messages:
        key = m["partition"], m["offset"]
        assert got[key]["watermark"] == (greatest and greatest - dt.timedelta(milliseconds=1))
        assert got[key]["is_late"] == (greatest is not None and m["date"] <= greatest - dt.timedelta(milliseconds=1))
        late |= {key} if got[key]["is_late"] else set()
        greatest = max(greatest or m["date"], m["date"])
    kept, whole = by_message(ops.late_rows_kept(spark, folder)), by_message(ops.history_lookup(spark, folder))
    assert late and set(kept) == late
    assert all(all(same(a, b) for a, b in zip(kept[key], whole[key])) for key in late)


def test_debit_sum_of_a_day_on_all_rows(spark, folder):
    rows = sorted(ops.op_history(spark, folder).collect(), key=lambda r: r["seq"])
    date = {r["seq"]: r["date"] and r["date"].replace(microsecond=0) for r in rows}
    for r in ops.debit_sum_24h_all_rows(spark, folder).collect():
        e = next(x for x in rows if x["seq"] == r["seq"])
        if e["accountNumber"] is None or date[e["seq"]] is None:
            assert r["debitSumLast24h"] == (0.0 if e["accountNumber"] is None else None)
            continue
        at = date[e["seq"]]
        amounts = [x["montant"] for x in rows if x["sign"] == "DEBIT" and x["accountNumber"] == e["accountNumber"] and date[x["seq"]]
                   and at - dt.timedelta(days=1) <= date[x["seq"]] <= at and (date[x["seq"]], x["seq"]) < (at, e["seq"])]
        amounts += [e["montant"]] if e["sign"] == "DEBIT" else []
        finite = all(map(math.isfinite, amounts))
        assert same(r["debitSumLast24h"], float(sum(Decimal(repr(a)) for a in amounts)) if finite else sum(amounts))


def test_bulk_actions(spark, folder):
    plain, enriched = by_message(ops.plain_projection(spark, folder)), by_message(ops.history_lookup(spark, folder))
    actions = ops.index_export(spark, folder).collect()
    assert len(actions) == 2 * len(plain)
    for r in actions:
        key, name = (r["partition"], r["offset"]), r["index"]
        assert json.loads(r["action"]) == {"index": {"_index": name} | ({} if r["doc_id"] is None else {"_id": r["doc_id"]})}
        body, source = json.loads(r["body"]), {"operations": plain, "raw_operations": enriched}[name][key]
        assert r["doc_id"] == body["id"] == plain[key]["id"]
        assert all(same(NON_FINITE.get(body[c], body[c]), source[c]) for c in S.FEATURE_COLS)
