"""Reference SQL (DuckDB dialect) that states what several queries return.

Each constant is named for what it computes and reads the landed tables as views under
their own names.  They are written independently of the Spark plans - trailing
features as a self-join, versions with ``row_number`` - so that comparing the two checks
the plans rather than repeating them.
"""

from __future__ import annotations

from acctflow import schemas as S

# NaN is tested as "not finite and not an infinity": DuckDB's isnan() misses some NaN
# bit patterns that Parquet files can hold.
# All history rows with dates truncated to the second and as epoch seconds.
_HISTORY = ("SELECT seq, id, montant, sign, accountNumber, libelle, date_trunc('second', date) AS date, fraude, "
            "CAST(epoch(date_trunc('second', date)) AS BIGINT) AS t FROM op_history")


def _trailing_features_sql() -> str:
    longest = max(S.HORIZON_SECONDS)
    aggs = []
    for i, (_, sec) in enumerate(S.HORIZONS):
        w = f"age <= {sec}"
        aggs += [
            f"count(rid) FILTER (WHERE {w}) AS c{i}",
            f"count(rid) FILTER (WHERE {w} AND rsign = 'DEBIT') AS d{i}",
            f"count(rid) FILTER (WHERE {w} AND rsign = 'CREDIT') AS k{i}",
            f"sum(CAST(CASE WHEN isfinite(rm) THEN rm END AS DECIMAL(38,10))) FILTER (WHERE {w} AND rsign = 'DEBIT') AS s{i}",
            f"count(*) FILTER (WHERE {w} AND rsign = 'DEBIT' AND (NOT isfinite(rm) AND rm != 'inf'::DOUBLE AND rm != '-inf'::DOUBLE)) AS n{i}",
            f"count(*) FILTER (WHERE {w} AND rsign = 'DEBIT' AND rm = 'inf'::DOUBLE) AS p{i}",
            f"count(*) FILTER (WHERE {w} AND rsign = 'DEBIT' AND rm = '-inf'::DOUBLE) AS q{i}",
        ]
    own_known = "CAST(coalesce(h.sign IN ('DEBIT', 'CREDIT'), false) AS INTEGER)"
    own_deb = "CAST(coalesce(h.sign = 'DEBIT', false) AS INTEGER)"
    own_cred = "CAST(coalesce(h.sign = 'CREDIT', false) AS INTEGER)"

    def guard(expr, zero):
        return f"CASE WHEN h.accountNumber IS NULL THEN {zero} WHEN h.t IS NULL THEN NULL ELSE {expr} END"

    cols = []
    for i, name in enumerate(S.HORIZON_NAMES):
        cols.append(f"CAST({guard(f'coalesce(c{i}, 0) + {own_known}', '0')} AS BIGINT) AS {S.total_count_col(name)}")
    for i, name in enumerate(S.HORIZON_NAMES):
        cols.append(f"CAST({guard(f'coalesce(d{i}, 0) + {own_deb}', '0')} AS BIGINT) AS {S.debit_count_col(name)}")
    for i, name in enumerate(S.HORIZON_NAMES):
        cols.append(f"CAST({guard(f'coalesce(k{i}, 0) + {own_cred}', '0')} AS BIGINT) AS {S.credit_count_col(name)}")
    for i, name in enumerate(S.HORIZON_NAMES):
        nan = f"(coalesce(n{i}, 0) + CAST(coalesce(NOT isfinite(h.montant) AND h.montant != 'inf'::DOUBLE AND h.montant != '-inf'::DOUBLE, false) AS INTEGER))"
        pinf = f"(coalesce(p{i}, 0) + CAST(h.montant = 'inf'::DOUBLE AS INTEGER))"
        ninf = f"(coalesce(q{i}, 0) + CAST(h.montant = '-inf'::DOUBLE AS INTEGER))"
        fin = f"CAST(coalesce(s{i}, 0) + coalesce(CAST(CASE WHEN isfinite(h.montant) THEN h.montant END AS DECIMAL(38,10)), 0) AS DOUBLE)"
        total = (f"CASE WHEN {nan} > 0 OR ({pinf} > 0 AND {ninf} > 0) THEN 'NaN'::DOUBLE "
                 f"WHEN {pinf} > 0 THEN 'inf'::DOUBLE WHEN {ninf} > 0 THEN '-inf'::DOUBLE ELSE {fin} END")
        cols.append(f"{guard(f'CASE WHEN h.sign = {chr(39)}DEBIT{chr(39)} THEN {total} ELSE 0.0 END', '0.0')} "
                    f"AS {S.debit_sum_col(name)}")
    return (
        f"WITH h AS ({_HISTORY}), "
        "pairs AS (SELECT e.seq, r.id AS rid, r.sign AS rsign, r.montant AS rm, e.t - r.t AS age "
        "FROM h e JOIN h r ON r.accountNumber = e.accountNumber AND r.t <= e.t "
        f"AND r.t >= e.t - {longest} AND (r.t < e.t OR r.seq < e.seq)), "
        f"agg AS (SELECT seq, {', '.join(aggs)} FROM pairs GROUP BY seq) "
        "SELECT h.seq, h.id, h.montant, h.sign, h.accountNumber, h.libelle, h.date, h.fraude, "
        f"{', '.join(cols)} FROM h LEFT JOIN agg ON agg.seq = h.seq")


# The 36 trailing features of every stored operation, as a self-join over 180 days.
ENRICH_OPERATIONS_SQL = _trailing_features_sql()
TRAILING_OPERATION_COUNT_SQL = f"SELECT seq, {', '.join(S.TOTAL_COUNT_COLS)} FROM ({ENRICH_OPERATIONS_SQL})"
TRAILING_DEBIT_COUNT_SQL = f"SELECT seq, {', '.join(S.DEBIT_COUNT_COLS)} FROM ({ENRICH_OPERATIONS_SQL})"
TRAILING_CREDIT_COUNT_SQL = f"SELECT seq, {', '.join(S.CREDIT_COUNT_COLS)} FROM ({ENRICH_OPERATIONS_SQL})"
TRAILING_DEBIT_SUM_SQL = f"SELECT seq, {', '.join(S.DEBIT_SUM_COLS)} FROM ({ENRICH_OPERATIONS_SQL})"

# Debit sums as the original job wrote them: the row's own amount on DEBIT rows with an account.
DEBIT_SUM_OWN_AMOUNT_SQL = (
    "SELECT seq, " + ", ".join(
        f"CASE WHEN sign = 'DEBIT' AND accountNumber IS NOT NULL THEN montant ELSE 0.0 END AS {c}"
        for c in S.DEBIT_SUM_COLS) + " FROM op_history")

# Operations without an account, all features zero.
ENRICHMENT_FALLBACK_SQL = (
    "SELECT seq, id, montant, sign, accountNumber, libelle, date_trunc('second', date) AS date, fraude, "
    + ", ".join([f"CAST(0 AS BIGINT) AS {c}" for c in S.COUNT_FEATURES] + [f"0.0 AS {c}" for c in S.DEBIT_SUM_COLS])
    + " FROM op_history WHERE accountNumber IS NULL")

# Newest stored version per id (highest seq), every null-id row kept.
UPSERT_BY_ID_SQL = (
    "SELECT id, montant, sign, accountNumber, libelle, date, seq, fraude FROM ("
    "SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM op_history WHERE id IS NOT NULL"
    ") WHERE rn = 1 UNION ALL "
    "SELECT id, montant, sign, accountNumber, libelle, date, seq, fraude FROM op_history WHERE id IS NULL")

FILTER_ACCOUNT_SQL = "SELECT * FROM op_history WHERE accountNumber = '900-0000001-68'"
FILTER_SIGN_SQL = "SELECT seq, id, sign, montant FROM op_history WHERE sign = 'DEBIT'"
FILTER_TIME_RANGE_SQL = (
    "SELECT seq, id, accountNumber, date_trunc('second', date) AS date FROM op_history "
    "WHERE date_trunc('second', date) BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' "
    "AND TIMESTAMPTZ '2025-12-01 23:59:59+00'")
TRUNCATE_TO_SECOND_SQL = "SELECT seq, id, date_trunc('second', date) AS date FROM op_history"

# The per-account search: resolved documents of one account and sign in December 2025.
ACCOUNT_WINDOW_AGGREGATE_SQL = (
    f"SELECT count(id) AS n_ids, coalesce(CAST(sum(CAST(montant AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS sum_montant "
    f"FROM ({UPSERT_BY_ID_SQL}) WHERE accountNumber = '900-0000001-68' AND sign = 'DEBIT' "
    "AND date_trunc('second', date) BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' "
    "AND TIMESTAMPTZ '2025-12-31 23:59:59+00'")

# Nine horizon bounds per distinct message, ending at its broker timestamp.
HORIZON_BOUNDS_SQL = (
    "WITH m AS (SELECT DISTINCT topic, partition, \"offset\", timestamp FROM op_messages), "
    "h AS (SELECT * FROM (VALUES " + ", ".join(f"('{n}', {s})" for n, s in S.HORIZONS) + ") v(horizon, seconds)) "
    "SELECT m.partition, m.\"offset\" AS \"offset\", h.horizon, CAST(h.seconds AS BIGINT) AS seconds, "
    "m.timestamp - to_seconds(h.seconds) AS lower, m.timestamp AS upper FROM m, h")

_SALES = ("SELECT CAST(timezone('UTC', transactionDate) AS DATE) AS d, productCategory AS category, "
          "CAST(totalAmount AS DECIMAL(38,10)) AS amount FROM retail_transactions WHERE transactionDate IS NOT NULL")
SALES_PER_CATEGORY_SQL = (f"SELECT d AS transactionDate, category, CAST(sum(amount) AS DOUBLE) AS totalAmount "
                          f"FROM ({_SALES}) GROUP BY d, category")
SALES_PER_DAY_SQL = f"SELECT d AS transactionDate, CAST(sum(amount) AS DOUBLE) AS totalAmount FROM ({_SALES}) GROUP BY d"
SALES_PER_MONTH_SQL = (f"SELECT CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year, "
                       f"CAST(sum(amount) AS DOUBLE) AS totalAmount FROM ({_SALES}) GROUP BY 1, 2")
RETAIL_ROLLUP_SQL = (
    f"SELECT 'category' AS grain, transactionDate, category, CAST(NULL AS INTEGER) AS month, "
    f"CAST(NULL AS INTEGER) AS year, totalAmount FROM ({SALES_PER_CATEGORY_SQL}) UNION ALL "
    f"SELECT 'day', transactionDate, NULL, NULL, NULL, totalAmount FROM ({SALES_PER_DAY_SQL}) UNION ALL "
    f"SELECT 'month', NULL, NULL, month, year, totalAmount FROM ({SALES_PER_MONTH_SQL})")

# Per horizon: operations with prior activity, and the mean trailing operation count.
HORIZON_ACTIVITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS horizon, CAST({sec} AS BIGINT) AS seconds, "
    f"count(*) FILTER (WHERE {S.total_count_col(name)} - k > 0) AS rows_with_history, "
    f"avg({S.total_count_col(name)}) AS mean_total "
    f"FROM (SELECT *, CAST(coalesce(sign IN ('DEBIT', 'CREDIT'), false) AS INTEGER) AS k "
    f"FROM ({ENRICH_OPERATIONS_SQL}) WHERE accountNumber IS NOT NULL AND date IS NOT NULL)"
    for name, sec in S.HORIZONS)
