"""Test that every job expressible in SQL returns exactly the result of its reference query."""

import pytest

from quaymart.plans.estimates import expected_sql as estimates_sql
from quaymart.plans.estimates import quantiles
from quaymart.plans.marts import expected_sql as marts_sql
from quaymart.plans.marts import jobs as marts
from quaymart.plans.marts import rehearsals as release_rehearsals
from quaymart.plans.marts import run
from quaymart.plans.models import expected_sql as models_sql
from quaymart.plans.models import order_forecast
from quaymart.plans.processed import cleaning, deliveries, ingest
from quaymart.plans.processed import expected_sql as processed_sql
from quaymart.plans.quality import expected_sql as quality_sql
from quaymart.plans.quality import (
    keys,
    landing,
    order_totals,
    outliers,
    profile,
    report_accounting,
    values,
    volumes,
)
from quaymart.plans.reports import expected_sql as reports_sql
from quaymart.plans.reports import (
    customers,
    fulfilment,
    nations,
    order_trends,
    restatement,
    stock,
    supply,
)
from quaymart.plans.warehouse import detail_tables, loading, rehearsals
from quaymart.plans.warehouse import expected_sql as warehouse_sql
from tests.ahead import run_checks_concurrently
from tests.comparing import assert_matches_sql

EXPECTED_SQL = {
    marts.mart_customers: marts_sql.CUSTOMERS_REPORT,
    marts.mart_lineitems: marts_sql.LINEITEMS_REPORT,
    marts.mart_orders: marts_sql.ORDERS_REPORT,
    marts.mart_suppliers: marts_sql.SUPPLIERS_REPORT,
    marts.mart_parts: marts_sql.PARTS_REPORT,
    marts.publish_external_tables: marts_sql.CATALOG_LISTING,
    run.run_all_marts: marts_sql.RUN_SUMMARY,
    release_rehearsals.rehearse_preview: marts_sql.RELEASE_PREVIEW,
    profile.profile_raw_columns: quality_sql.COLUMN_PROFILES,
    keys.validate_raw_keys: quality_sql.KEY_FINDINGS,
    keys.validate_raw_references: quality_sql.ORPHAN_FINDINGS,
    values.validate_raw_values: quality_sql.RULE_FINDINGS,
    landing.validate_landing_files: quality_sql.FILE_FINDINGS,
    landing.late_landing_by_month: quality_sql.LANDING_DELAYS,
    volumes.landing_volume_by_week: quality_sql.WEEKLY_VOLUMES,
    report_accounting.reconcile_marts_to_raw: quality_sql.ROW_RECONCILIATION,
    report_accounting.orders_without_nation: quality_sql.ORDERS_WITHOUT_NATION,
    report_accounting.cleaning_impact_by_month: quality_sql.CLEANING_IMPACT,
    order_totals.reconcile_order_totals: quality_sql.ORDER_TOTAL_VERDICTS,
    outliers.order_price_outliers: quality_sql.PRICE_OUTLIERS,
    ingest.ingest_order_files: processed_sql.PARSED_ORDERS,
    ingest.ingest_lineitem_files: processed_sql.PARSED_LINES,
    deliveries.load_deliveries: processed_sql.DELIVERY_RECONCILIATION,
    cleaning.processed_customer: processed_sql.PROCESSED_CUSTOMERS,
    cleaning.processed_orders: processed_sql.PROCESSED_ORDERS,
    cleaning.processed_lineitem: processed_sql.PROCESSED_LINES,
    cleaning.processed_part: processed_sql.PROCESSED_PARTS,
    cleaning.processed_supplier: processed_sql.PROCESSED_SUPPLIERS,
    cleaning.processed_partsupp: processed_sql.PROCESSED_OFFERS,
    loading.lake_to_warehouse: warehouse_sql.CLEANED_ORDERS_REPORT,
    rehearsals.rehearse_reload: warehouse_sql.LAYER_TOTALS,
    rehearsals.rehearse_merge: warehouse_sql.MERGE_ACTIONS,
    rehearsals.rehearse_upserts: warehouse_sql.ORDER_HEADERS,
    rehearsals.rehearse_lineitems_refresh: warehouse_sql.REFRESHED_LINEITEMS_REPORT,
    rehearsals.rehearse_orders_refresh: warehouse_sql.REFRESHED_MONTHS,
    detail_tables.load_order_line_fact: warehouse_sql.ORDER_LINE_FACT,
    detail_tables.load_customer_history: warehouse_sql.CUSTOMER_HISTORY,
    order_trends.orders_mart_rollup: reports_sql.ORDERS_ROLLUP,
    order_trends.monthly_revenue_trend: reports_sql.REVENUE_TREND,
    restatement.restated_orders_by_month: reports_sql.RESTATED_ORDERS,
    nations.nation_scorecard: reports_sql.NATION_SCORECARD,
    nations.top_orders_by_nation: reports_sql.TOP_ORDERS,
    nations.trade_flows: reports_sql.TRADE_FLOWS,
    fulfilment.fulfilment_by_month: reports_sql.FULFILMENT,
    customers.customer_order_report: reports_sql.CUSTOMER_ORDERS,
    customers.customer_value_classes: reports_sql.CUSTOMER_VALUE_CLASSES,
    customers.customer_cohorts: reports_sql.CUSTOMER_COHORTS,
    fulfilment.open_order_backlog: reports_sql.ORDER_BACKLOG,
    fulfilment.returns_by_part_type: reports_sql.PART_TYPE_RETURNS,
    supply.cheapest_supply_nation: reports_sql.CHEAPEST_NATIONS,
    supply.supplier_delivery_report: reports_sql.SUPPLIER_DELIVERIES,
    supply.part_sourcing_report: reports_sql.PART_SOURCING,
    supply.supply_margin_report: reports_sql.SUPPLY_MARGINS,
    supply.supplier_pools: reports_sql.SUPPLIER_POOLS,
    stock.stock_cover_by_offer: reports_sql.STOCK_COVER,
    stock.goods_in_transit_by_day: reports_sql.GOODS_IN_TRANSIT,
    quantiles.exact_line_percentiles: estimates_sql.SHIP_MODE_PERCENTILES,
    quantiles.approx_balance_median_rollup: estimates_sql.BALANCE_MEDIANS,
    order_forecast.monthly_orders_forecast: models_sql.ORDERS_FORECAST,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


def compare_jobs_with_sql(spark, request, lake: str) -> dict:
    return run_checks_concurrently(
        spark,
        request,
        "job",
        lambda job: assert_matches_sql(job(spark, lake), EXPECTED_SQL[job], lake),
    )


@pytest.fixture(scope="module")
def on_the_sample_lake(spark, request, sample_lake) -> dict:
    return compare_jobs_with_sql(spark, request, sample_lake)


@pytest.fixture(scope="module")
def on_awkward_rows(spark, request, setting, awkward_lake) -> dict:
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        return compare_jobs_with_sql(spark, request, awkward_lake)


@pytest.fixture(scope="module")
def on_empty_tables(spark, request, empty_lake) -> dict:
    return compare_jobs_with_sql(spark, request, empty_lake)


@parametrize_jobs
def test_matches_sql_on_sample_lake(on_the_sample_lake, job):
    on_the_sample_lake[job].result()


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_shuffle_joins(on_awkward_rows, job):
    on_awkward_rows[job].result()


@parametrize_jobs
def test_matches_sql_on_empty_tables(on_empty_tables, job):
    on_empty_tables[job].result()
