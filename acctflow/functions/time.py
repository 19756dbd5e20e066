"""Event-time helpers: the fixed date layout and truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first 19 characters of a payload date must have exactly this shape.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def truncate_to_second(ts: Column) -> Column:
    """Drop the sub-second part (never rounds up); null stays null."""
    return F.date_trunc("second", ts)


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)
