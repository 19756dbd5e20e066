"""Batch rebuild of the plain and enriched operation tables from the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.operators import anomalies, features
from acctflow.operators.upsert import upsert_by_id
from acctflow.plans.operations import op_history
from acctflow.session import materialize, new_work_dir

COLUMNS = ["seq", "id", "montant", "sign", "accountNumber", "libelle", "date", *S.FEATURE_COLS, "fraude"]


def operation_backfill_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine undated rows, keep the newest version of every id, enrich in event order.

    Writes ``<out>/quarantine`` (rows without a date), ``<out>/enriched`` and
    ``<out>/plain`` (one document per id, null-id rows each kept; plain features are
    zero) with overwrite, so running the job again gives the same tables.  Returns the
    enriched table as written.
    """
    out = out_dir or new_work_dir(spark, "backfill")
    history = op_history(spark, folder)
    history.filter(F.col("date").isNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    kept = materialize(upsert_by_id(history.filter(F.col("date").isNotNull())))
    enriched = features.enrich_in_event_order(kept).select(*COLUMNS)
    enriched.write.mode("overwrite").parquet(f"{out}/enriched")
    kept.selectExpr("seq", "id", "montant", "sign", "accountNumber", "libelle", "date_trunc('second', date) AS date",
                    *features.zero_features(), "fraude").write.mode("overwrite").parquet(f"{out}/plain")
    return spark.read.parquet(f"{out}/enriched")


def account_activity_anomalies(spark: SparkSession, folder: str, min_rows: int = 30, factor: float = 5.0) -> DataFrame:
    """Operations whose short-term activity is far above their account's level over 180 days."""
    rows = operation_backfill_job(spark, folder).filter(F.col("accountNumber").isNotNull())
    return anomalies.above_usual(rows, min_rows, factor)
