"""Test the idempotent and incremental loads by replaying the lake's history before they are scheduled.

Every row has a landing timestamp, so the lake can be read as of an earlier date. Each replay loads that snapshot
into an empty target, runs the production job to catch up, and returns the job's result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaymart.locations import Source, Target, open_with_empty_target
from quaymart.parallel import run_concurrently
from quaymart.plans.warehouse import loading, merging, refreshing, upserts
from quaymart.sources.tables import ORDERS
from quaymart.storage.warehouse import MAIN, STAGING


def rehearse_reload(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load staging and main twice and return the totals of all three layers to show that the load is idempotent."""
    lake, warehouse = open_with_empty_target(spark, source, target)
    loading.publish_and_load(lake, warehouse)
    return loading.load_reports(spark, lake, warehouse)


def rehearse_merge(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    since: date = date(2024, 1, 1)
) -> DataFrame:
    """Merge the current orders report into a main table built from rows landed before `since`."""
    lake, warehouse = open_with_empty_target(spark, source, target)
    run_concurrently(
        spark,
        lambda: merging.load_orders_report(lake.landed(before=since), warehouse, MAIN),
        lambda: merging.load_orders_report(lake, warehouse, STAGING),
    )
    return merging.merge_staging_into_main(warehouse)


def rehearse_upserts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert orders by landing year, then replay the oldest batch to simulate a restart. Returns the main table."""
    lake, warehouse = open_with_empty_target(spark, source, target)
    batches = upserts.stage_batches(lake, warehouse)
    for batch in [*batches, *batches[:1]]:
        upserts.upsert_batch(batch, warehouse)
    return upserts.get_main_orders_table(warehouse).read()


def rehearse_lineitems_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    since: date = date(2024, 10, 1)
) -> DataFrame:
    """Build the lineitems report from rows landed before `since`, then refresh the orders with newer line items."""
    lake, warehouse = open_with_empty_target(spark, source, target)
    refreshing.store_lineitems_report(lake.landed(before=since), warehouse)
    return refreshing.refresh_lineitems_report(spark, lake, warehouse, since=since)


def rehearse_orders_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    since: date = date(2024, 10, 1)
) -> DataFrame:
    """Build the monthly report from orders landed before `since`, then refresh the months with newer orders."""
    lake, warehouse = open_with_empty_target(spark, source, target)
    refreshing.store_monthly_report(
        lake.landed(before=since, tables=[ORDERS]), warehouse
    )
    return refreshing.refresh_orders_report(spark, lake, warehouse, since=since)
