"""Entry points that build or publish individual reports. Each returns the result as seen by SQL readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import aggregate_rows, union_all
from quaymart.parallel import parallel_map
from quaymart.plans.marts import publishing
from quaymart.plans.marts.declarations import (
    CUSTOMERS_MART,
    LINEITEMS_MART,
    MARTS,
    ORDERS_MART,
    PARTS_MART,
    SUPPLIERS_MART,
    Mart,
)
from quaymart.sources.lake import PLAIN_LAYOUT, Lake


def mart_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build and publish the customers report: customers and balances per region, nation and market segment."""
    return publishing.build(CUSTOMERS_MART, *open_locations(spark, source, target))


def mart_lineitems(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build and publish the lineitems report: line count, value, delivery time and return flags per order."""
    return publishing.build(LINEITEMS_MART, *open_locations(spark, source, target))


def mart_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build and publish the orders report: counts, prices and statuses per month, nation and priority."""
    return publishing.build(ORDERS_MART, *open_locations(spark, source, target))


def mart_suppliers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build and publish the suppliers report: suppliers and balances per region and nation."""
    return publishing.build(SUPPLIERS_MART, *open_locations(spark, source, target))


def mart_parts(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Build and publish the parts report: offers, prices and costs per supplier nation, type and container."""
    return publishing.build(PARTS_MART, *open_locations(spark, source, target))


def mart_orders_typed_lake(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Publish the orders report from a lake of already typed tables, named without the `raw_` prefix.

    Such a lake may store order dates as timestamps and keys as narrower integers; the job logic is the same.
    """
    return mart_orders(spark, Lake(spark, source, PLAIN_LAYOUT), target)


def publish_external_tables(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Drop and re-create the five external tables over their folders, and list their columns in the catalog.

    No files are modified, except that any report not yet written is built first.
    """
    lake, warehouse = open_locations(spark, source, target)

    def republish(mart: Mart) -> DataFrame:
        if not publishing.is_written(mart, warehouse):
            publishing.build(mart, lake, warehouse)
        table = publishing.publish(mart, warehouse)
        column_metadata = (
            {
                "table_name": lit(mart.table),
                "column_position": lit(position),
                "column_name": lit(name.lower()),
                "data_type": lit(data_type),
                "row_count": count("*"),
            }
            for position, (name, data_type) in enumerate(table.dtypes, start=1)
        )
        return aggregate_rows(table, column_metadata)

    return union_all(parallel_map(spark, MARTS, republish))
