"""The ledger topic as a stream: quarantine per batch, versions upserted by pk.

Each micro-batch writes its accepted versions and its rejected messages to
``<table>/batch_id=<n>`` (overwrite, so a replayed batch rewrites its own files).  The
ledger table is read by resolving versions across batches - highest ``versionnum`` per
pk, ties to the later message - so a lower version arriving after a higher one never
wins, whatever the batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.operators import ledger
from acctflow.session import ensure_utc
from acctflow.sources.topic import KafkaTopic, read_topic_stream


@dataclass
class LedgerStream:
    source: KafkaTopic | str
    output_dir: str
    checkpoint_dir: str
    trigger_seconds: int = 5
    available_now: bool = False
    max_files_per_trigger: int | None = None


def process_batch(job: LedgerStream, batch: DataFrame, batch_id: int) -> None:
    ensure_utc(batch.sparkSession)
    parsed = ledger.parse_ledger_messages(batch.dropDuplicates(["topic", "partition", "offset"])).persist()
    try:
        parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value_text") \
            .write.mode("overwrite").parquet(f"{job.output_dir}/ledger_quarantine/batch_id={batch_id}")
        parsed.filter(F.col("reason").isNull()).select("timestamp", "partition", "offset", *ledger.FIELD_NAMES) \
            .write.mode("overwrite").parquet(f"{job.output_dir}/ledger_versions/batch_id={batch_id}")
    finally:
        parsed.unpersist()


def start(spark: SparkSession, job: LedgerStream):
    ensure_utc(spark)
    stream = read_topic_stream(spark, job.source, max_files_per_trigger=job.max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(job, df, bid))
              .option("checkpointLocation", job.checkpoint_dir))
    if job.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{job.trigger_seconds} seconds")
    return writer.start()


def run_available(spark: SparkSession, job: LedgerStream) -> None:
    job.available_now = True
    query = start(spark, job)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ledger_table(spark: SparkSession, root: str) -> DataFrame:
    versions = spark.read.parquet(f"{root}/ledger_versions").drop("batch_id")
    # Landed-twice messages may sit in two batches; they are the same version.
    versions = versions.dropDuplicates(["partition", "offset"])
    return ledger.newest_versions(versions).select(*ledger.FIELD_NAMES)
