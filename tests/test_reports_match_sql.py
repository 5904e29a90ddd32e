"""Every report with a SQL statement of its result agrees with DuckDB."""

import pytest

from conftest import assert_matches_sql
from lakecart.plans import bronze_reports as br
from lakecart.plans import history_reports as hr
from lakecart.plans import page_reports as pr
from lakecart.plans import silver_reports as sr
from lakecart.plans import sketches as sk

CASES = [
    (sr.run_silver_lines, sr.SILVER_TRANSFORM_SQL),
    (sr.run_daily_line_totals, sr.DAILY_LINE_TOTALS_SQL),
    (sr.run_customer_spend, sr.CUSTOMER_SPEND_SQL),
    (sr.run_product_demand, sr.PRODUCT_DEMAND_SQL),
    (sr.run_top_products_per_date, sr.TOP_PRODUCTS_PER_DATE_SQL),
    (sr.run_silver_quality_report, sr.SILVER_QUALITY_REPORT_SQL),
    (sr.run_silver_reconciliation, sr.SILVER_RECONCILIATION_SQL),
    (br.run_late_arrival_report, br.LATE_ARRIVAL_REPORT_SQL),
    (br.run_order_level_fees, br.ORDER_LEVEL_FEES_SQL),
    (br.run_duplicate_batch_audit, br.DUPLICATE_BATCH_AUDIT_SQL),
    (br.run_scan_load_dates, br.SCAN_LOAD_DATES_SQL),
    (br.run_evolve_bronze_union, br.EVOLVE_BRONZE_UNION_SQL),
    (sk.run_approx_distinct_customers_per_date, sk.APPROX_DISTINCT_CUSTOMERS_PER_DATE_SQL),
    (hr.run_latest_snapshot, hr.LATEST_SNAPSHOT_SQL),
    (hr.run_snapshot_history, hr.SNAPSHOT_HISTORY_SQL),
    (hr.run_reload_audit, hr.RELOAD_AUDIT_SQL),
    (hr.run_table_freshness, hr.TABLE_FRESHNESS_SQL),
    (hr.run_snapshot_lineage, hr.SNAPSHOT_LINEAGE_SQL),
    (hr.run_incremental_promotion, hr.INCREMENTAL_PROMOTION_SQL),
    (pr.run_late_page_report, pr.LATE_PAGE_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, fn, sql):
    assert_matches_sql(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), odd, sql)
