"""Topic reads: connector options, landed-file paths and de-duplication."""

import datetime as dt

from acctflow.sinks.bulk import search_store_options
from acctflow.sources.topic import KafkaTopic, dedupe_messages, sasl_options, stream_path


def test_kafka_options_from_parameters():
    # Broker names and login are made up for the test.
    topic = KafkaTopic("broker-a:9092", "bank.operations.v1", group_id="ops", max_offsets_per_trigger=1000,
                       options=sasl_options("svc-user", "not-a-real-secret"))
    opts = topic.reader_options()
    assert opts["kafka.bootstrap.servers"] == "broker-a:9092"
    assert opts["subscribe"] == "bank.operations.v1"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.group.id"] == "ops"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert 'username="svc-user"' in opts["kafka.sasl.jaas.config"]


def test_search_store_options():
    # Host names and login are made up for the test.
    opts = search_store_options("search-a:9200", "raw_operations", username="writer", password="not-a-real-secret")
    assert opts["es.resource"] == "raw_operations"
    assert opts["es.mapping.id"] == "id"
    assert opts["es.net.http.auth.user"] == "writer"


def test_stream_path_for_a_single_file(spark, data_dir):
    path = f"{data_dir}/sf0.001/op_messages.parquet"
    assert stream_path(spark, path) == path[:-1] + "[t]"
    assert stream_path(spark, f"{data_dir}/sf0.001") == f"{data_dir}/sf0.001"


def test_rows_landed_twice_count_once(spark):
    ts = dt.datetime(2026, 1, 1)
    rows = [(None, b"{}", "t", 0, 1, ts, 0), (None, b"{}", "t", 0, 1, ts, 0), (None, b"{}", "t", 0, 2, ts, 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int")
    assert dedupe_messages(df).count() == 2
