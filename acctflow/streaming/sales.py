"""Daily shop sales totals maintained by a streaming aggregation.

The sales lines are read as a stream; a stateful aggregation keeps, per UTC day, the
exact decimal sum of amounts and the counts of non-finite amounts (the state has one
row per day, however many lines arrive).  In update mode each micro-batch emits the
days it changed, written to ``daily/batch_id=<n>``; the current table is the newest
emitted row per day, so lines arriving after later days were seen still land in their
own day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.functions import money
from acctflow.session import ensure_utc
from acctflow.sources.topic import stream_path

RETAIL_SCHEMA = ("transactionId string, productId string, productName string, productCategory string, "
                 "productPrice double, productBrand string, productQuantity int, totalAmount double, "
                 "currency string, customerId string, transactionDate timestamp, paymentMethod string")


@dataclass
class SalesStream:
    source: str
    output_dir: str
    checkpoint_dir: str
    trigger_seconds: int = 5
    available_now: bool = False
    max_files_per_trigger: int | None = None


def _write(job: SalesStream, batch: DataFrame, batch_id: int) -> None:
    batch.withColumn("batch_id", F.lit(batch_id)) \
        .write.mode("overwrite").parquet(f"{job.output_dir}/daily/batch_id={batch_id}")


def start(spark: SparkSession, job: SalesStream):
    ensure_utc(spark)
    reader = spark.readStream.schema(RETAIL_SCHEMA)
    if job.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(job.max_files_per_trigger))
    p = money.amount_parts(F.col("totalAmount"), F.lit(True))
    daily = (reader.parquet(stream_path(spark, job.source))
             .filter(F.col("transactionDate").isNotNull())
             .select(F.to_date("transactionDate").alias("transactionDate"), *[v.alias(f"_{k}") for k, v in p.items()])
             .groupBy("transactionDate")
             .agg(*[F.sum(f"_{k}").alias(f"_{k}") for k in p]))
    writer = (daily.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _write(job, df, bid))
              .option("checkpointLocation", job.checkpoint_dir))
    if job.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{job.trigger_seconds} seconds")
    return writer.start()


def run_available(spark: SparkSession, job: SalesStream) -> None:
    job.available_now = True
    query = start(spark, job)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    rows = spark.read.parquet(f"{root}/daily")
    latest = rows.groupBy("transactionDate").agg(
        F.max_by(F.struct("_dec", "_nan", "_pinf", "_ninf"), "batch_id").alias("s"))
    return latest.select("transactionDate",
                         money.combine(F.col("s._dec"), F.col("s._nan"), F.col("s._pinf"), F.col("s._ninf"))
                         .alias("totalAmount"))
