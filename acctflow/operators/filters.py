"""Selections of stored operations, and the per-account search the enrichment is built on.

Filters are plain predicates on stored columns so that Spark pushes them into the
Parquet scan; the time range is rewritten from "date truncated to the second lies in
[lo, hi]" into bounds on the raw date, which the scan can use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.functions import money
from acctflow.functions.time import truncate_to_second
from acctflow.operators.upsert import upsert_by_id


def _ts(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return dt.datetime.fromisoformat(value)


def date_in_range(date_col: str, lo: str | dt.datetime, hi: str | dt.datetime):
    """``lo <= truncate_to_second(date) <= hi`` as bounds on the raw date (UTC).

    ``truncate(d) >= lo`` holds exactly when ``d >= ceil(lo)``, and ``truncate(d) <= hi``
    exactly when ``d < floor(hi) + 1 s``; both are plain comparisons the scan can push down.
    """
    lo_t, hi_t = _ts(lo), _ts(hi)
    lo_ceil = lo_t if lo_t.microsecond == 0 else lo_t.replace(microsecond=0) + dt.timedelta(seconds=1)
    hi_next = hi_t.replace(microsecond=0) + dt.timedelta(seconds=1)
    c = F.col(date_col)
    # Literals go in as text so that the session time zone (UTC) reads them, not the
    # Python process's local zone.
    return ((c >= F.lit(lo_ceil.isoformat(sep=" ")).cast("timestamp"))
            & (c < F.lit(hi_next.isoformat(sep=" ")).cast("timestamp")))


def filter_account(history: DataFrame, account: str) -> DataFrame:
    """Stored operations of one account, by exact match (case and blanks count)."""
    return history.filter(F.col("accountNumber") == F.lit(account))


def filter_sign(history: DataFrame, sign: str) -> DataFrame:
    """Stored operations whose sign equals ``sign`` exactly; null matches nothing."""
    return history.filter(F.col("sign") == F.lit(sign))


def filter_time_range(history: DataFrame, lo, hi) -> DataFrame:
    """Stored operations dated in the closed range [lo, hi] once truncated to the second."""
    return history.filter(date_in_range("date", lo, hi)).withColumn("date", truncate_to_second(F.col("date")))


def account_window_aggregate(history: DataFrame, account: str, sign: str | None, lo, hi) -> DataFrame:
    """One account's stored documents of one sign (any sign when None) in a closed time range.

    Versions are resolved first, so a rewritten operation counts only as its newest
    write.  Returns one row: ``n_ids`` (documents with an id) and ``sum_montant`` (exact
    sum of all matching amounts, 0.0 when none).
    """
    # Only ids that ever stood in the account can have their newest version there.
    here = filter_account(history, account)
    versions = history.join(here.select("id").distinct(), "id", "left_semi").select(*history.columns)
    docs = upsert_by_id(versions.unionByName(here.where("id IS NULL")))
    cond = (F.col("accountNumber") == F.lit(account)) & date_in_range("date", lo, hi)
    if sign is not None:
        cond = cond & (F.col("sign") == F.lit(sign))
    return docs.filter(cond).agg(F.count("id").alias("n_ids"),
                                 money.exact_sum(F.col("montant"), money.rare_groups(here.select("montant"))).alias("sum_montant"))
