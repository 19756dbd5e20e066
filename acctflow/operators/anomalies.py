"""Operations that stand out from their own account's past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.functions import money
from acctflow.operators.features import DEFAULT_CHUNK_SECONDS, is_debit
from acctflow.operators.trailing import result_col, trailing_sums

SHORT = ("1Min", "5Min", "10Min", "1h", "24h")
COUNTS = [column(h) for column in (S.total_count_col, S.debit_count_col, S.credit_count_col) for h in SHORT]
SUMS = [S.debit_sum_col(h) for h in SHORT]
#: The baseline is what the second horizon holds beyond the first.
DAY, BASELINE = 86400, 15552000


def above_usual(rows: DataFrame, min_rows: int, factor: float) -> DataFrame:
    """One row for each operation and feature above ``factor`` times its account's usual value.

    The usual value is the feature's mean over the account's operations of the last 180 days
    but for the last 24 hours; features with fewer than ``min_rows`` of them are left out.
    Debit sums compare debits only and leave out sums that are not finite.
    """
    finite = lambda c: is_debit(F.col("sign")) & money.is_finite(F.col(c)) & ~F.isnan(c)
    measures = {"_n": F.lit(1).cast("long")} | {f"_v_{c}": F.col(c) for c in COUNTS}
    measures |= {f"_v_{c}": F.when(finite(c), F.col(c).try_cast(money.SUM_TYPE)) for c in SUMS}
    measures |= {f"_n_{c}": F.when(finite(c), 1).otherwise(0).cast("long") for c in SUMS}
    slim = rows.select("seq", "accountNumber", "date", "sign", *COUNTS, *SUMS, F.unix_seconds("date").alias("_t"))
    past = trailing_sums(slim, key="accountNumber", time="_t", order="seq", measures=measures, horizons=[DAY, BASELINE], chunk_size=DEFAULT_CHUNK_SECONDS)
    before = lambda m: F.col(result_col(m, 1)) - F.col(result_col(m, 0))
    judged = [
        F.struct(F.lit(c).alias("feature"), F.when(F.lit(c in COUNTS) | is_debit(F.col("sign")), F.col(c).cast("double")).alias("value"),
                 before(f"_v_{c}").cast(money.SUM_TYPE).alias("total"), before("_n" if c in COUNTS else f"_n_{c}").alias("n_baseline"))
        for c in (*COUNTS, *SUMS)
    ]
    # Divided as decimals of 20 places, where both numbers fit, so that only the mean is rounded.
    exact = F.try_divide(F.col("total").try_cast("decimal(28,10)"), F.col("n_baseline").try_cast("decimal(10,0)")).cast("double")
    usual = F.coalesce(exact, F.try_divide(F.col("total").cast("double"), F.col("n_baseline")))
    return (past.select("seq", "accountNumber", "date", F.inline(F.array(*judged)))
            .where((F.col("n_baseline") >= min_rows) & ~F.isnan("value"))
            .withColumn("usual", usual).where(F.col("value") > factor * F.col("usual"))
            .select("seq", "feature", "accountNumber", "date", "value", "usual", "n_baseline"))
