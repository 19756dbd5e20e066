"""The message topics: batch reads of a landed topic and streaming reads.

A landed topic has the columns of Spark's Kafka source (key, value, topic, partition,
offset, timestamp, timestampType).  Rows landed twice share (topic, partition, offset)
and count once; producer retries have new offsets and stay separate messages.

Live topics are read with Spark's Kafka source.  The broker list, topic, consumer group
and security settings are parameters; nothing is hard-coded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from acctflow import schemas as S
from acctflow.session import ensure_utc


@dataclass(frozen=True)
class KafkaTopic:
    """Where a live topic is read from."""
    bootstrap_servers: str
    topic: str
    group_id: str | None = None
    starting_offsets: str = "earliest"
    #: Messages in one micro-batch at most, so that a first start takes its backlog in parts.
    max_offsets_per_trigger: int | None = 5_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "true",
        }
        if self.group_id:
            opts["kafka.group.id"] = self.group_id
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        opts.update(self.options)
        return opts


def sasl_options(username: str, password: str, mechanism: str = "PLAIN",
                 protocol: str = "SASL_SSL") -> dict[str, str]:
    """Client options for a broker that requires a login; pass them in ``KafkaTopic.options``."""
    module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "kafka.security.protocol": protocol,
        "kafka.sasl.mechanism": mechanism,
        "kafka.sasl.jaas.config": f'{module} required username="{username}" password="{password}";',
    }


def dedupe_messages(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per message: rows landed twice share (topic, partition, offset).

    The exchange is sized explicitly (``spark.sql.shuffle.partitions`` by default) rather
    than left to adaptive coalescing: payload decoding follows in the same stage and is
    CPU-bound, so it needs the parallelism even when the raw bytes are small.
    """
    n = partitions or int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["topic", "partition", "offset"]
    return messages.repartition(n, *keys).dropDuplicates(keys)


def raw_topic_view(messages: DataFrame) -> DataFrame:
    """Messages with key and value as UTF-8 text; no payload is parsed or dropped."""
    return messages.selectExpr("topic", "partition", "offset", "timestamp",
                               "CAST(key AS STRING) AS key_text", "CAST(value AS STRING) AS value_text")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The file source watches folders; a landed table that is one file is given as a glob
    that matches exactly that file (its last character in brackets).
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic_stream(spark: SparkSession, source: KafkaTopic | str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame with the Kafka columns.

    ``source`` is a live :class:`KafkaTopic`, or a folder of landed Parquet files that
    is replayed in file-name order (a backfill or an offline test of the same job).
    """
    ensure_utc(spark)
    if isinstance(source, KafkaTopic):
        return spark.readStream.format("kafka").options(**source.reader_options()).load()
    reader = spark.readStream.schema(S.TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, source))
