"""Resolve a job's `source` and `target` arguments to its input lake and output warehouse."""

from pyspark.sql import SparkSession

from quaymart.sources.lake import Lake
from quaymart.sources.tables import ALL_TABLES
from quaymart.storage import files
from quaymart.storage.warehouse import Warehouse

Source = str | Lake
Target = str | Warehouse | None


def open_lake(spark: SparkSession, source: Source) -> Lake:
    """Resolve `source` to a lake, using the default layout if it is a URI."""
    return source if isinstance(source, Lake) else Lake(spark, str(source))


def open_warehouse(spark: SparkSession, target: str | Warehouse) -> Warehouse:
    """Resolve `target` to a warehouse, using the default schema if it is a URI."""
    return target if isinstance(target, Warehouse) else Warehouse(spark, str(target))


def open_locations(
    spark: SparkSession, source: Source, target: Target
) -> tuple[Lake, Warehouse]:
    """Open a job's source and target. Without a target, results are written to a new scratch warehouse.

    Jobs overwrite directories under their target, so a target that overlaps a source table is rejected. Only the
    processed layer may be read from inside the target.
    """
    lake = open_lake(spark, source)
    if target is None:
        return lake, Warehouse.scratch(spark)
    warehouse = open_warehouse(spark, target)
    for table in ALL_TABLES:
        if not lake.is_cleaned(table) and files.uris_overlap(
            spark, lake.location(table), warehouse.root
        ):
            raise ValueError(
                f"target {warehouse.root} overlaps the source {lake.location(table)}"
            )
    return lake, warehouse


def open_with_empty_target(
    spark: SparkSession, source: Source, target: Target
) -> tuple[Lake, Warehouse]:
    """Open the source and require an empty target, for jobs that roll back tables and are unsafe on a live warehouse."""
    lake, warehouse = open_locations(spark, source, target)
    if files.list_names(spark, warehouse.root):
        raise FileExistsError(
            f"this job needs an empty target, and {warehouse.root} is not"
        )
    return lake, warehouse
