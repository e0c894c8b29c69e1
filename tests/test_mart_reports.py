"""Mart reports over the order log against independent DuckDB statements."""

import pytest

from salesmart.plans import mart, mart_sql

from .compare import assert_same, duck

CASES = [
    (mart.batch_validation, mart_sql.BATCH_VALIDATION),
    (mart.null_violations, mart_sql.NULL_VIOLATIONS),
    (mart.domain_violations, mart_sql.DOMAIN_VIOLATIONS),
    (mart.duplicate_keys, mart_sql.DUPLICATE_KEYS),
    (mart.city_dimension_state, mart_sql.CITY_DIMENSION),
    (mart.customer_dimension_state, mart_sql.CUSTOMER_DIMENSION),
    (mart.item_dimension_state, mart_sql.ITEM_DIMENSION),
    (mart.sales_fact_state, mart_sql.SALES_FACT),
    (mart.sales_fact_with_status, mart_sql.SALES_FACT_WITH_STATUS),
    (mart.fact_insert_absent, mart_sql.FACT_INSERT_ABSENT),
    (mart.fact_insert_null_unsafe, mart_sql.FACT_INSERT_NULL_UNSAFE),
    (mart.customer_period_totals_report, mart_sql.CUSTOMER_PERIOD_TOTALS),
    (mart.customer_retention_report, mart_sql.CUSTOMER_RETENTION),
    (mart.customer_retention_with_status, mart_sql.CUSTOMER_RETENTION_WITH_STATUS),
    (mart.customer_retention_full_week, mart_sql.CUSTOMER_RETENTION_FULL_WEEK),
    (mart.customer_retention_monthly, mart_sql.CUSTOMER_RETENTION_MONTHLY),
    (mart.collapsed_order_lines, mart_sql.COLLAPSED_ORDER_LINES),
    (mart.dimension_changes_report, mart_sql.DIMENSION_CHANGES),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck(folder), sql)
