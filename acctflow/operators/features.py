"""The 36 trailing activity features of an operation, in event order.

For an operation ``e`` and a horizon ``h``, its history ``H`` is the rows of the same
account (exact string) with ``e.date - h <= date <= e.date`` that come before ``e`` in
``(date, seq)`` order, dates truncated to the second.  Then

    total    = rows of H with an id            + 1 if e is DEBIT or CREDIT
    debits   = DEBIT rows of H with an id      + 1 if e is DEBIT
    credits  = CREDIT rows of H with an id     + 1 if e is CREDIT
    debitSum = exact sum of DEBIT amounts of H (ids or not) + e.montant, on DEBIT rows only

Signs match only the exact strings DEBIT and CREDIT.  Operations without an account
cannot be enriched: they keep all 36 features at zero and are nobody's history.
Operations without a date get null features and are nobody's history either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow import schemas as S
from acctflow.functions import money
from acctflow.functions.time import epoch_seconds, truncate_to_second
from acctflow.operators.trailing import MIN_HOT_ROWS, result_col, trailing_sums

DEFAULT_CHUNK_SECONDS = 3600
MEASURES = ("_m_cnt", "_m_deb", "_m_cred", "_m_dec", "_m_nan", "_m_pinf", "_m_ninf")


def is_debit(sign: Column) -> Column:
    return F.coalesce(sign == F.lit(S.DEBIT), F.lit(False))


def is_credit(sign: Column) -> Column:
    return F.coalesce(sign == F.lit(S.CREDIT), F.lit(False))


def measure_names(groups: Sequence[int]) -> list[str]:
    """The measures of a document when rare amounts touch ``groups`` of digits."""
    return [*MEASURES, *(f"_m_{name}" for name in money.group_names(groups))]


def document_measures(df_id: Column, sign: Column, montant: Column, groups: Sequence[int] = ()) -> dict[str, Column]:
    """What one stored document adds to another operation's history."""
    has_id = df_id.isNotNull()
    parts = money.amount_parts(montant, is_debit(sign), groups)
    return {
        "_m_cnt": F.when(has_id, 1).otherwise(0).cast("long"),
        "_m_deb": F.when(has_id & is_debit(sign), 1).otherwise(0).cast("long"),
        "_m_cred": F.when(has_id & is_credit(sign), 1).otherwise(0).cast("long"),
    } | {f"_m_{name}": part for name, part in parts.items()}


def features_from_history(sign: str, montant: str, hist: dict[str, list[str]], groups: Sequence[int] = ()) -> list[Column]:
    """The 36 named feature columns from history sums.

    ``hist[measure][i]`` is the SQL of the history sum for horizon ``i`` (never null).
    The operation adds itself according to its sign; debit sums are filled on DEBIT
    rows only.
    """
    deb = f"coalesce({sign} = '{S.DEBIT}', false)"
    cred = f"coalesce({sign} = '{S.CREDIT}', false)"
    own = money.parts_sql(montant, deb)
    out: list[str] = []
    for i, name in enumerate(S.HORIZON_NAMES):
        out.append(f"CAST({hist['_m_cnt'][i]} + CASE WHEN {deb} OR {cred} THEN 1 ELSE 0 END AS BIGINT)"
                   f" AS {S.total_count_col(name)}")
    for i, name in enumerate(S.HORIZON_NAMES):
        out.append(f"CAST({hist['_m_deb'][i]} + CASE WHEN {deb} THEN 1 ELSE 0 END AS BIGINT)"
                   f" AS {S.debit_count_col(name)}")
    for i, name in enumerate(S.HORIZON_NAMES):
        out.append(f"CAST({hist['_m_cred'][i]} + CASE WHEN {cred} THEN 1 ELSE 0 END AS BIGINT)"
                   f" AS {S.credit_count_col(name)}")
    if groups:
        added = money.amount_parts(F.col(montant), F.expr(deb), groups)
        totals = [money.combine(*[F.expr(hist[f"_m_{part}"][i]) + value for part, value in added.items()], groups=groups) for i in range(len(S.HORIZONS))]
        return [F.expr(text) for text in out] + [F.when(F.expr(deb), total).otherwise(F.lit(0.0)).alias(name)
                                                 for total, name in zip(totals, S.DEBIT_SUM_COLS)]
    for i, name in enumerate(S.HORIZON_NAMES):
        total = money.combine_sql(*(f"{hist[m][i]} + {own[p]}" for m, p in
                                    (("_m_dec", "dec"), ("_m_nan", "nan"), ("_m_pinf", "pinf"),
                                     ("_m_ninf", "ninf"))))
        out.append(f"CASE WHEN {deb} THEN {total} ELSE 0.0D END AS {S.debit_sum_col(name)}")
    return [F.expr(text) for text in out]


def zero_features() -> list[str]:
    return ([f"CAST(0 AS BIGINT) AS {c}" for c in S.COUNT_FEATURES]
            + [f"0.0D AS {c}" for c in S.DEBIT_SUM_COLS])


def null_features() -> list[str]:
    return ([f"CAST(NULL AS BIGINT) AS {c}" for c in S.COUNT_FEATURES]
            + [f"CAST(NULL AS DOUBLE) AS {c}" for c in S.DEBIT_SUM_COLS])


def enrich_in_event_order(ops: DataFrame, *, key: str = "accountNumber", order: str = "seq",
                          chunk_size: int = DEFAULT_CHUNK_SECONDS, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Attach the 36 features to every operation (one row out per row in).

    ``ops`` has the operation fields (``id, montant, sign, accountNumber, libelle, date``)
    and a unique ``order`` column that breaks ties between operations of the same
    second.  ``date`` is truncated to the second first.  Other columns pass through.
    """
    base_cols = ops.columns
    ops = ops.withColumn("date", truncate_to_second(F.col("date")))
    enrichable = ops.filter(F.col(key).isNotNull() & F.col("date").isNotNull()) \
        .withColumn("_t", epoch_seconds(F.col("date")))
    groups = money.rare_groups(ops.where(is_debit(F.col("sign"))).select("montant"))
    hist = trailing_sums(enrichable, key=key, time="_t", order=order,
                         measures=document_measures(F.col("id"), F.col("sign"), F.col("montant"), groups),
                         horizons=S.HORIZON_SECONDS, chunk_size=chunk_size, min_hot_rows=min_hot_rows)
    sums = {m: [result_col(m, i) for i in range(len(S.HORIZONS))] for m in measure_names(groups)}
    enriched = hist.select(*[f"`{c}`" for c in base_cols], *features_from_history("sign", "montant", sums, groups))
    cols = [f"`{c}`" for c in base_cols]
    no_account = ops.filter(F.col(key).isNull()).selectExpr(*cols, *zero_features())
    no_date = ops.filter(F.col(key).isNotNull() & F.col("date").isNull()).selectExpr(*cols, *null_features())
    return enriched.unionByName(no_account).unionByName(no_date)


def debit_sums_own_amount(ops: DataFrame, key: str = "accountNumber") -> list[Column]:
    """Debit sums as the original job writes them: each equals the row's own amount.

    The search it issued registered the aggregate under one name and read it back under
    another, so no history ever reached the sums; only the row's own amount did.
    """
    own = F.when(is_debit(F.col("sign")) & F.col(key).isNotNull(), F.col("montant")).otherwise(F.lit(0.0))
    return [own.alias(c) for c in S.DEBIT_SUM_COLS]


def debit_sum_24h_all_rows(ops: DataFrame, *, key: str = "accountNumber", order: str = "seq",
                           chunk_size: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Earlier single-horizon debit sum: 24 hours of prior debits, filled on every row.

    On DEBIT rows the row's own amount is added; other rows get the history alone.
    """
    base_cols = ops.columns
    ops = ops.withColumn("date", truncate_to_second(F.col("date")))
    enrichable = ops.filter(F.col(key).isNotNull() & F.col("date").isNotNull()) \
        .withColumn("_t", epoch_seconds(F.col("date")))
    groups = money.rare_groups(ops.where(is_debit(F.col("sign"))).select("montant"))
    own = money.amount_parts(F.col("montant"), is_debit(F.col("sign")), groups)
    measures = {f"_m_{part}": value for part, value in own.items()}
    hist = trailing_sums(enrichable, key=key, time="_t", order=order, measures=measures,
                         horizons=[86400], chunk_size=chunk_size)
    total = money.combine(*[F.col(result_col(f"_m_{part}", 0)) + value for part, value in own.items()], groups=groups)
    enriched = hist.select(*base_cols, total.alias("debitSumLast24h"))
    rest = ops.filter(F.col(key).isNull() | F.col("date").isNull()).select(
        *base_cols, F.when(F.col(key).isNull(), F.lit(0.0)).alias("debitSumLast24h"))
    return enriched.unionByName(rest)
