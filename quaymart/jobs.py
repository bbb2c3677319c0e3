"""Registry of CLI jobs. Each job is exposed as a subcommand named after its function."""

from quaymart.plans.estimates import buyers, heavy_keys, quantiles
from quaymart.plans.marts import jobs as marts
from quaymart.plans.marts import preview, release, run
from quaymart.plans.marts import rehearsals as release_rehearsals
from quaymart.plans.models import delivery_days, order_forecast, return_risk
from quaymart.plans.processed import cleaning, deliveries, ingest
from quaymart.plans.quality import (
    keys,
    landing,
    order_totals,
    outliers,
    profile,
    report_accounting,
    structure,
    values,
    volumes,
)
from quaymart.plans.reports import (
    customers,
    fulfilment,
    nations,
    order_trends,
    restatement,
    stock,
    supply,
)
from quaymart.plans.warehouse import (
    detail_tables,
    housekeeping,
    loading,
    merging,
    refreshing,
    rehearsals,
    upserts,
)
from quaymart.streaming import current_rows, daily_counts, order_matching
from quaymart.streaming import marts as streaming_marts

JOBS = (
    # Reports
    run.run_all_marts,
    run.resume_marts,
    marts.mart_customers,
    marts.mart_lineitems,
    marts.mart_orders,
    marts.mart_suppliers,
    marts.mart_parts,
    marts.publish_external_tables,
    preview.preview_release,
    release.release_marts,
    release.switch_release,
    # Validation and reconciliation
    structure.validate_raw_structure,
    keys.validate_raw_keys,
    keys.validate_raw_references,
    values.validate_raw_values,
    landing.validate_raw_files,
    landing.validate_landing_files,
    profile.profile_raw_columns,
    landing.late_landing_by_month,
    volumes.landing_volume_by_week,
    report_accounting.reconcile_marts_to_raw,
    report_accounting.orders_without_nation,
    report_accounting.cleaning_impact_by_month,
    order_totals.reconcile_order_totals,
    outliers.order_price_outliers,
    # Ingestion and cleaning
    ingest.land_text_files,
    ingest.ingest_order_files,
    ingest.ingest_lineitem_files,
    deliveries.load_deliveries,
    cleaning.processed_customer,
    cleaning.processed_orders,
    cleaning.processed_lineitem,
    cleaning.processed_part,
    cleaning.processed_supplier,
    cleaning.processed_partsupp,
    # Warehouse loads
    loading.lake_to_warehouse,
    loading.load_reports,
    merging.merge_orders_report,
    upserts.upsert_orders,
    refreshing.refresh_lineitems_report,
    refreshing.refresh_orders_report,
    detail_tables.load_order_line_fact,
    detail_tables.load_customer_history,
    housekeeping.list_obsolete_folders,
    # Analyses
    order_trends.orders_mart_rollup,
    order_trends.monthly_revenue_trend,
    restatement.restated_orders_by_month,
    nations.nation_scorecard,
    nations.top_orders_by_nation,
    nations.trade_flows,
    customers.customer_order_report,
    customers.customer_value_classes,
    customers.customer_cohorts,
    fulfilment.fulfilment_by_month,
    fulfilment.open_order_backlog,
    fulfilment.returns_by_part_type,
    supply.cheapest_supply_nation,
    supply.supplier_delivery_report,
    supply.part_sourcing_report,
    supply.supply_margin_report,
    supply.supplier_pools,
    stock.stock_cover_by_offer,
    stock.goods_in_transit_by_day,
    # Estimates and models
    quantiles.exact_line_percentiles,
    quantiles.approx_line_price_quantiles,
    quantiles.approx_balance_median_rollup,
    buyers.approx_distinct_buyers,
    heavy_keys.approx_heavy_join_keys,
    delivery_days.delivery_days_model,
    return_risk.return_risk_model,
    order_forecast.monthly_orders_forecast,
    # Streaming
    streaming_marts.stream_mart_orders,
    streaming_marts.stream_mart_lineitems,
    current_rows.stream_customer_balances,
    current_rows.stream_processed_lineitem,
    daily_counts.stream_landing_validation,
    daily_counts.stream_daily_shipments,
    order_matching.stream_order_line_match,
    # Simulations that replay historical lake data into an empty target
    release_rehearsals.rehearse_preview,
    rehearsals.rehearse_reload,
    rehearsals.rehearse_merge,
    rehearsals.rehearse_upserts,
    rehearsals.rehearse_lineitems_refresh,
    rehearsals.rehearse_orders_refresh,
)
