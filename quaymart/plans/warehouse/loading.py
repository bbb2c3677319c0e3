"""Load the published reports into the warehouse's staging and main tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaymart.errors import ReconciliationError
from quaymart.functions.hashing import rows_fingerprint
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import union_all
from quaymart.parallel import parallel_map
from quaymart.plans.marts import publishing
from quaymart.plans.marts.declarations import MARTS, ORDERS_MART, Mart
from quaymart.plans.marts.run import try_build_marts, raise_failures
from quaymart.plans.processed.cleaning import process_lake
from quaymart.plans.quality.structure import REPORT_INPUTS, validate_schemas
from quaymart.sources.lake import Lake
from quaymart.sources.tables import INCREMENTAL_TABLES
from quaymart.storage.warehouse import EXTERNAL, LAYERS, MAIN, STAGING, Warehouse


def lake_to_warehouse(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run the full pipeline: validate, clean, build reports from the cleaned data, publish, and load staging and main.

    Schemas are validated before anything is written. Every step fully overwrites its output, so an interrupted
    pipeline can safely be rerun. Returns the main orders table.
    """
    lake, warehouse = open_locations(spark, source, target)
    validate_schemas(
        lake,
        REPORT_INPUTS | {table: tuple(table.columns) for table in INCREMENTAL_TABLES},
    )
    raise_failures(try_build_marts(process_lake(lake, warehouse), warehouse))
    parallel_map(spark, MARTS, lambda mart: load_report(mart, warehouse))
    return warehouse.table(MAIN, ORDERS_MART.table)


def load_reports(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the five published reports into staging and then main tables, building any missing reports first.

    Returns each report's row count and `counted` total in each of the three layers.
    """
    lake, warehouse = open_locations(spark, source, target)
    publish_and_load(lake, warehouse)
    return compute_layer_totals(warehouse)


def publish_and_load(lake: Lake, warehouse: Warehouse) -> None:
    """Publish each report if needed and load it into staging and main, processing the reports in parallel."""

    def publish_and_load_mart(mart: Mart) -> None:
        publishing.published(mart, lake, warehouse)
        load_report(mart, warehouse)

    parallel_map(lake.spark, MARTS, publish_and_load_mart)


def load_report(mart: Mart, warehouse: Warehouse) -> DataFrame:
    """Overwrite a report's staging table from its external table, then promote it to main if the two reconcile."""
    external_df = warehouse.table(EXTERNAL, mart.table)
    staging_df = warehouse.replace_table(STAGING, mart.table, external_df)
    if not fingerprints_match(mart.check_columns(staging_df), external_df):
        raise ReconciliationError(
            f"staging table {mart.table} differs from its external table; main is unchanged"
        )
    return warehouse.replace_table(MAIN, mart.table, staging_df)


def fingerprints_match(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Check whether two DataFrames hold the same rows by comparing fingerprints, with one scan each and no join."""
    fingerprint = rows_fingerprint(left_df.columns)
    left_fingerprint, right_fingerprint = (
        left_df.agg(fingerprint).union(right_df.agg(fingerprint)).collect()
    )
    return left_fingerprint == right_fingerprint


def compute_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return `row_count` and `counted` for every report in the external, staging and main layers."""
    totals = (
        publishing.coverage(mart, warehouse.table(layer, mart.table)).withColumn(
            "layer", lit(layer)
        )
        for mart in MARTS
        for layer in LAYERS
    )
    return union_all(totals).select("table_name", "layer", "row_count", "counted")
