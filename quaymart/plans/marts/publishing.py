"""Write reports to their folders and expose them to SQL readers as external tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from quaymart.functions.aggregates import total
from quaymart.parallel import parallel_map
from quaymart.plans.marts.declarations import Mart
from quaymart.sources.lake import Lake
from quaymart.storage import files
from quaymart.storage.warehouse import EXTERNAL, Warehouse


def write_report(mart: Mart, report: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with the report, sorted by `mart.sort_by` if set."""
    return files.write_parquet(
        report.orderBy(*mart.sort_by) if mart.sort_by else report, folder
    )


def build(mart: Mart, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Compute a report, overwrite its folder, publish it, and return the published table.

    The previous report stays published until the new one has been computed. The table is then dropped from the
    catalog while the rows are copied into its folder, so a partial write is never mistaken for a complete report.
    `release.release_marts` also avoids this downtime, at the cost of one folder per release.
    """
    report = mart.check_columns(mart.compute(lake))
    if is_written(mart, warehouse):
        report = files.materialize(report, mart.folder)
    folder = warehouse.folder(mart.folder)
    warehouse.drop_external(mart.table)
    write_report(mart, report, folder)
    set_current_folder(mart, warehouse, mart.folder)
    return warehouse.ensure_table(EXTERNAL, mart.table, mart.ddl, folder)


def publish(mart: Mart, warehouse: Warehouse) -> DataFrame:
    """Drop and re-create a report's external table over its existing folder."""
    folder = _get_validated_folder(mart, warehouse)
    warehouse.drop_external(mart.table)
    return warehouse.ensure_table(EXTERNAL, mart.table, mart.ddl, folder)


def published(mart: Mart, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Return a report's table, first building the report or creating the table if either is missing.

    This is the read path, so it never drops or relocates a table, even during a concurrent release.
    """
    if warehouse.has_table(EXTERNAL, mart.table):
        if not warehouse.location(EXTERNAL, mart.table).startswith(
            warehouse.folder("")
        ):
            raise ValueError(
                f"{warehouse.table_name(EXTERNAL, mart.table)} belongs to another target"
            )
        return warehouse.table(EXTERNAL, mart.table)
    if is_written(mart, warehouse):
        return warehouse.ensure_table(
            EXTERNAL, mart.table, mart.ddl, _get_validated_folder(mart, warehouse)
        )
    return build(mart, lake, warehouse)


def get_or_build_reports(
    marts: Sequence[Mart], lake: Lake, warehouse: Warehouse
) -> list[DataFrame]:
    """Call `published` for each mart, building any missing reports in parallel."""
    return parallel_map(
        lake.spark, marts, lambda mart: published(mart, lake, warehouse)
    )


def get_current_folder(mart: Mart, warehouse: Warehouse) -> str:
    """Return a report's current location: the active release folder if any, otherwise its default folder."""
    return warehouse.folder(
        warehouse.pointer(EXTERNAL, mart.table).get() or mart.folder
    )


def set_current_folder(mart: Mart, warehouse: Warehouse, relative_path: str) -> None:
    """Persist a report's location so that its table can be re-created in any catalog."""
    if get_current_folder(mart, warehouse) != warehouse.folder(relative_path):
        warehouse.pointer(EXTERNAL, mart.table).set(relative_path)


def is_written(mart: Mart, warehouse: Warehouse) -> bool:
    return files.is_complete(warehouse.spark, get_current_folder(mart, warehouse))


def coverage(mart: Mart, rows: DataFrame) -> DataFrame:
    """Return one row with a report's `table_name`, `row_count`, and the sum of its counting column as `counted`."""
    return rows.agg(
        lit(mart.table).alias("table_name"),
        count("*").alias("row_count"),
        total(mart.counting_column).alias("counted"),
    )


def _get_validated_folder(mart: Mart, warehouse: Warehouse) -> str:
    """Validate and return the current folder. Spark silently reads files whose schema differs from the table's."""
    folder = get_current_folder(mart, warehouse)
    if not files.is_complete(warehouse.spark, folder):
        raise FileNotFoundError(f"{folder} holds no finished report")
    mart.check_columns(warehouse.spark.read.parquet(folder))
    return folder
