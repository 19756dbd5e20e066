"""Reading the landed tables.

Every job takes the folder that holds the tables as an argument; a table named
``name`` is the Parquet dataset ``<folder>/<name>.parquet``.  Spark prunes columns and
pushes filters into the scan, so jobs select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctflow.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))
