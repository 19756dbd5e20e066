"""Tables that batches keep current."""

import random

import pytest

from acctflow.operators.upsert import latest_by_key
from acctflow.plans import operations as ops
from acctflow.testing import compare_frames

SCHEMA = "id string, n long, text string"


def rows_of(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def put(table, spark, rows, **options):
    return table.upsert(spark.createDataFrame(rows, SCHEMA), **options)


def test_jobs_may_write_the_same_table_again(spark, data_dir, tmp_path):
    folder, out = f"{data_dir}/sf0.001", str(tmp_path / "tables")
    first = ops.write_plain_table(spark, folder, out).toPandas()
    assert compare_frames(ops.write_plain_table(spark, folder, out).toPandas(), first) == []


def test_restating_twice_finds_nothing_stale(spark, data_dir, tmp_path):
    folder, out = f"{data_dir}/sf0.001", str(tmp_path / "tables")
    first = ops.feature_restatement_job(spark, folder, out).toPandas()
    again = ops.feature_restatement_job(spark, folder, out).toPandas()
    assert first["stale"].any() and not again["stale"].any()
    assert compare_frames(again.drop(columns="stale"), first.drop(columns="stale")) == []


def test_newest_rows_are_found_in_one_pass(spark, tmp_path):
    rows = [("a", 1), ("a", 2), (None, 1), (None, 1), ("b", 1)]
    spark.createDataFrame(rows, "id string, at int").write.parquet(str(tmp_path / "rows"))
    newest = latest_by_key(spark.read.parquet(str(tmp_path / "rows")), "id", ["at"])
    assert sorted(map(tuple, newest.collect()), key=str) == [("a", 2), ("b", 1), (None, 1), (None, 1)]
    assert newest._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
