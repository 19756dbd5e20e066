"""Jobs compared with the same rules written in plain Python."""

import datetime as dt
import gzip
import math
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from acctflow.plans import operations as ops
from acctflow.session import ensure_utc
from acctflow.sinks.bulk import write_bulk_file

DAY = dt.datetime(2026, 1, 5)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_topic_health_report(spark, folder):
    landed = ops.read_table(spark, folder, "op_messages").withColumn("day", F.to_date("timestamp")).withColumn("us", F.unix_micros("timestamp")).collect()
    dates = {(r["partition"], r["offset"]): r["us"] for r in ops.decode_operations(spark, folder).withColumn("us", F.unix_micros("date")).collect()}
    rejected = {(r["partition"], r["offset"]) for r in ops.validate_payloads(spark, folder).collect()}
    days, seen, met, delays = defaultdict(Counter), set(), set(), defaultdict(list)
    for r in sorted(landed, key=lambda r: (r["us"], r["partition"], r["offset"])):
        place, day = (r["partition"], r["offset"]), r["day"]
        if place in seen:
            days[day]["copies"] += 1
            continue
        seen.add(place)
        payload = r["key"] and bytes(r["key"]), r["value"] and bytes(r["value"])
        days[day].update(messages=1, retries=r["value"] is not None and payload in met, rejected=place in rejected)
        met.add(payload)
        if place in dates:
            delays[day].append((r["us"] - dates[place]) // 1000)
    expected = set()
    for day, n in days.items():
        late = sorted(delays[day])
        at = [late[-(-len(late) * p // 100) - 1] if late else None for p in (50, 99, 100)]
        expected.add((day, n["messages"], n["copies"], n["retries"], n["rejected"], *at))
    assert {tuple(r) for r in ops.topic_health_report(spark, folder).collect()} == expected


def test_daily_activity_and_merged_documents(spark, folder):
    stored = {}
    for n, r in enumerate(ops.op_history(spark, folder).orderBy("seq").collect()):
        stored[r["id"] if r["id"] is not None else n] = ("history", r["accountNumber"], r["sign"])
    new, spread = {}, Counter()
    for n, r in enumerate(ops.accepted(spark, folder).orderBy(*ops.ARRIVAL).collect()):
        new[r["id"] if r["id"] is not None else -1 - n] = r
    stored |= {k: ("message", r["accountNumber"], r["sign"]) for k, r in new.items()}
    merged = ops.merge_messages_into_history(spark, folder).select("origin", "accountNumber", "sign").collect()
    assert Counter(map(tuple, merged)) == Counter(stored.values())
    for r in new.values():
        if r["accountNumber"] is not None:
            spread[r["accountNumber"], r["date"].date()] += 1
    daily = ops.account_daily_activity(spark, folder).select("accountNumber", F.col("day").cast("string"), "n_operations").collect()
    by_utc_day = {(r[0], dt.date.fromisoformat(r[1])): r[2] for r in daily}
    assert by_utc_day == dict(spread)


def test_jobs_write_their_tables_once(spark, folder, tmp_path):
    rejected = ops.validate_payloads(spark, folder, out_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == rejected.count() > 0
    with pytest.raises(Exception, match="rejected operation message"):
        ops.validate_payloads(spark, folder, fail_fast=True)
    actions = ops.index_export(spark, folder, bulk_path=str(tmp_path / "bulk"))
    assert spark.read.text(str(tmp_path / "bulk")).count() == 2 * actions.count() > 0


def test_bulk_files_are_compressed_and_hold_every_line(spark, tmp_path):
    actions = spark.createDataFrame([('{"index":{"_id":"a"}}', '{"id":"a"}'), ('{"index":{}}', '{"id":null}')], "action string, body string")
    write_bulk_file(actions, str(tmp_path / "bulk"))
    files = [gzip.decompress(f.read_bytes()).decode() for f in (tmp_path / "bulk").glob("part-*.gz")]
    assert sorted("".join(files).splitlines()) == sorted(line for row in actions.collect() for line in row)


def test_shuffle_files_go_with_their_query(spark, tmp_path):
    ensure_utc(spark)
    files = lambda: spark._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().toString().count("shuffle_")
    before = files()
    spark.range(1000).repartition(3, "id").write.parquet(str(tmp_path / "rows"))
    end = time.time() + 20
    while files() > before and time.time() < end:
        time.sleep(0.2)
    assert files() <= before
