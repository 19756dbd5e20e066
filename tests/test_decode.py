"""Decoding and validation of operation payloads, one case per coercion or rejection."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.operators import decode
from acctflow.plans import operations as ops
from acctflow.session import materialize

BASE = '{"id":"a1","montant":100.0,"sign":"DEBIT","accountNumber":"A","libelle":"rent","date":"2024-07-01T12:00:00"}'

# Payloads made up for the test: each changes one thing in BASE.
CASES = [
    ('{"id":"a1","sign":"DEBIT","accountNumber":"A","libelle":"x","date":"2024-07-01T12:00:00"}', None, {"montant": 0.0}),
    ('{"id":"a1","montant":null,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00"}', None, {"montant": 0.0}),
    ('{"id":"a1","montant":"12.5","sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00"}', None, {"montant": 12.5}),
    ('{"id":"a1","montant":"","sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00"}', None, {"montant": 0.0}),
    ('{"id":"a1","montant":"Infinity","sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00"}', None,
     {"montant": float("inf")}),
    ('{"id":"a1","montant":NaN,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00"}', "malformed", {}),
    ('{"id":"a1","montant":"abc","sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00"}', "bad_value", {}),
    ('{"id":7,"montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00"}', None, {"id": "7"}),
    ('{"id":{"a":1},"montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00"}', "bad_value", {}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00","fraude":true}', None,
     {"fraude": True}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00","fraude":"yes"}',
     "bad_value", {}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00","x":1}', "unknown_key", {}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A"}', "missing_date", {}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":null}', "missing_date", {}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":1704103200123}', None,
     {"date": dt.datetime(2024, 1, 1, 10, 0, 0, 123000)}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-01-01T10:00:00.9+02:00"}', None,
     {"date": dt.datetime(2024, 1, 1, 10, 0, 0)}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-02-30T10:00:00"}', "bad_value", {}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"31/01/2026 10:00"}', "bad_value", {}),
    ('{"id":"a1","montant":1,"sign":" debit ","accountNumber":" A","date":"2024-07-01T12:00:00"}', None,
     {"sign": " debit ", "accountNumber": " A"}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00","debitSumLast24h":3}',
     None, {}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00","debitSumLast24h":"3"}',
     "bad_value", {}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00","count1m":1}', "unknown_key", {}),
    (BASE + ' trailing', "malformed", {}),
    (BASE + BASE, "malformed", {}),
    (BASE + ',' + BASE, "malformed", {}),
    ('{"id":"a1","id":"a2","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00"}', None, {"id": "a2"}),
    ('{"id":"a1","montant":1,"sign":"DEBIT","accountNumber":"A","date":"2024-07-01T12:00:00","%s":1e30}' % S.COUNT_FEATURES[0],
     "bad_value", {}),
    ('{bad', "malformed", {}),
    ('[' + BASE + ']', "malformed", {}),
    ('', "malformed", {}),
    ('null', "null_payload", {}),
    (None, "null_payload", {}),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(None if text is None else bytearray(text.encode()), "t", 0, i, dt.datetime(2024, 7, 1), 0)
            for i, (text, _, _) in enumerate(CASES)]
    rows.append((bytearray(b'{"id":"\xff"}'), "t", 0, len(CASES), dt.datetime(2024, 7, 1), 0))
    msgs = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp, "
                                       "timestampType int").withColumn("key", F.lit(None).cast("binary"))
    return {r["offset"]: r for r in decode.parse_operation_messages(msgs).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(decoded, i):
    _, reason, fields = CASES[i]
    r = decoded[i]
    assert r["reason"] == reason
    for k, v in fields.items():
        assert r[k] == v, k


def test_invalid_utf8_is_malformed(decoded):
    assert decoded[len(CASES)]["reason"] == "malformed"


def test_payloads_are_parsed_once(spark, data_dir):
    accepted = ops.accepted(spark, f"{data_dir}/sf0.001")
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_intermediate_rows_are_read_by_column(spark):
    rows = materialize(spark.range(10).selectExpr("id", "repeat('x', 100) AS text"))
    assert "ReadSchema: struct<id:bigint>" in rows.select("id")._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["id"] for r in rows.collect()) == list(range(10))


def test_a_payload_is_read_as_json_once(spark):
    topic = spark.createDataFrame([], S.TOPIC_SCHEMA)
    plan = decode.parse_operation_messages(topic).select("reason", "id")._jdf.queryExecution().analyzed().toString()
    assert plan.count("parse_json") == 1 and "json_object_keys" not in plan
