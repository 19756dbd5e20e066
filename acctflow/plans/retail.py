"""Shop sales jobs over a folder of landed tables (``retail_transactions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctflow.operators import sales
from acctflow.session import materialize, new_work_dir
from acctflow.sources.tables import read_table


def retail_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_transactions")


def sales_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_per_category(retail_transactions(spark, folder))


def sales_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_per_day(retail_transactions(spark, folder))


def sales_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_per_month(retail_transactions(spark, folder))


def retail_rollup_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-category, per-day and per-month tables; return them stacked by grain.

    The sales table is scanned and shuffled once: the per-category partial sums are
    materialized and the two coarser grains are rolled up from them.
    """
    out = out_dir or new_work_dir(spark, "retail")
    parts = materialize(sales.category_parts(retail_transactions(spark, folder)))
    results = sales.all_grains(parts)
    for grain, table in (("category", "sales_per_category"), ("day", "sales_per_day"), ("month", "sales_per_month")):
        results[grain].write.mode("overwrite").parquet(f"{out}/{table}")
    written = {g: spark.read.parquet(f"{out}/{t}") for g, t in
               (("category", "sales_per_category"), ("day", "sales_per_day"), ("month", "sales_per_month"))}
    return sales.stacked(written)
