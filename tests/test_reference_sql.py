"""Queries against independent reference SQL (DuckDB) on the sf0.01 tables."""

import pytest

from acctflow.plans import operations as ops
from acctflow.plans import reference_sql as ref
from acctflow.plans import retail
from acctflow.testing import compare_frames, duckdb_result

CASES = [
    (ops.truncate_to_second, ref.TRUNCATE_TO_SECOND_SQL),
    (ops.upsert_by_id, ref.UPSERT_BY_ID_SQL),
    (ops.filter_account, ref.FILTER_ACCOUNT_SQL),
    (ops.filter_sign, ref.FILTER_SIGN_SQL),
    (ops.filter_time_range, ref.FILTER_TIME_RANGE_SQL),
    (ops.account_window_aggregate, ref.ACCOUNT_WINDOW_AGGREGATE_SQL),
    (ops.debit_sum_own_amount, ref.DEBIT_SUM_OWN_AMOUNT_SQL),
    (ops.enrich_operations, ref.ENRICH_OPERATIONS_SQL),
    (ops.enrichment_fallback, ref.ENRICHMENT_FALLBACK_SQL),
    (ops.horizon_activity_profile, ref.HORIZON_ACTIVITY_PROFILE_SQL),
    (retail.sales_per_category, ref.SALES_PER_CATEGORY_SQL),
    (retail.sales_per_day, ref.SALES_PER_DAY_SQL),
    (retail.sales_per_month, ref.SALES_PER_MONTH_SQL),
    (retail.retail_rollup_job, ref.RETAIL_ROLLUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, query, sql):
    folder = f"{data_dir}/sf0.01"
    got = query(spark, folder).toPandas()
    expected = duckdb_result(sql, folder)
    assert compare_frames(got, expected) == []


def test_horizon_bounds_small(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = ops.horizon_bounds(spark, folder).toPandas()
    assert compare_frames(got, duckdb_result(ref.HORIZON_BOUNDS_SQL, folder)) == []
