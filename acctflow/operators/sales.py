"""Shop sales totals per day and category, per day and per calendar month.

Days and months are UTC.  Every sale line counts (repeats and corrections included),
lines without a date are left out, and amounts are added whatever their currency.
Totals are exact decimal sums, so they do not depend on partitioning or order.  The
per-day and per-month totals are rolled up from the per-category partial sums, so the
large table is scanned and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.functions import money

PARTS = ("dec", "nan", "pinf", "ninf")


def _category_parts(sales: DataFrame) -> DataFrame:
    p = money.amount_parts(F.col("totalAmount"), F.lit(True))
    return (sales.filter(F.col("transactionDate").isNotNull())
            .select(F.to_date("transactionDate").alias("transactionDate"),
                    F.col("productCategory").alias("category"),
                    *[p[k].alias(f"_{k}") for k in PARTS])
            .groupBy("transactionDate", "category")
            .agg(*[F.sum(f"_{k}").alias(f"_{k}") for k in PARTS]))


def _total() -> F.Column:
    return money.combine(*[F.col(f"_{k}") for k in PARTS]).alias("totalAmount")


def _rollup(parts: DataFrame, *keys) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(f"_{k}").alias(f"_{k}") for k in PARTS])


def sales_per_category(sales: DataFrame) -> DataFrame:
    return _category_parts(sales).select("transactionDate", "category", _total())


def sales_per_day(sales: DataFrame) -> DataFrame:
    return _rollup(_category_parts(sales), "transactionDate").select("transactionDate", _total())


def sales_per_month(sales: DataFrame) -> DataFrame:
    days = _rollup(_category_parts(sales), "transactionDate")
    return (_rollup(days.select(F.month("transactionDate").alias("month"),
                                F.year("transactionDate").alias("year"), *[f"_{k}" for k in PARTS]),
                    "month", "year")
            .select("month", "year", _total()))


def all_grains(category_parts: DataFrame) -> dict[str, DataFrame]:
    """The three results from one set of per-category partial sums."""
    days = _rollup(category_parts, "transactionDate")
    months = _rollup(days.select(F.month("transactionDate").alias("month"),
                                 F.year("transactionDate").alias("year"), *[f"_{k}" for k in PARTS]),
                     "month", "year")
    return {
        "category": category_parts.select("transactionDate", "category", _total()),
        "day": days.select("transactionDate", _total()),
        "month": months.select("month", "year", _total()),
    }


def stacked(results: dict[str, DataFrame]) -> DataFrame:
    """The three grains in one table, tagged by grain; unused columns are null."""
    cat = results["category"].select(F.lit("category").alias("grain"), "transactionDate", "category",
                                     F.lit(None).cast("int").alias("month"), F.lit(None).cast("int").alias("year"),
                                     "totalAmount")
    day = results["day"].select(F.lit("day").alias("grain"), "transactionDate",
                                F.lit(None).cast("string").alias("category"),
                                F.lit(None).cast("int").alias("month"), F.lit(None).cast("int").alias("year"),
                                "totalAmount")
    month = results["month"].select(F.lit("month").alias("grain"), F.lit(None).cast("date").alias("transactionDate"),
                                    F.lit(None).cast("string").alias("category"), "month", "year", "totalAmount")
    return cat.unionByName(day).unionByName(month)


def category_parts(sales: DataFrame) -> DataFrame:
    return _category_parts(sales)
