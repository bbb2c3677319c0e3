"""Replace the published reports without downtime for readers."""

from pyspark.sql import DataFrame, SparkSession

from quaymart.locations import Source, Target, open_locations, open_warehouse
from quaymart.operators.frames import union_all
from quaymart.parallel import parallel_map
from quaymart.plans.marts import publishing
from quaymart.plans.marts.declarations import MARTS, Mart
from quaymart.storage import files
from quaymart.storage.warehouse import EXTERNAL, Warehouse

RELEASES_DIR = "releases"


def release_marts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Replace each of the five reports atomically, so readers never see partial data or a missing table.

    All five are written to a new folder under `releases`. Once every write has completed, each table's location is
    switched in a single catalog operation. Previous folders are retained, so in-flight queries finish on their
    original files, and a failed write does not affect readers. Returns each table's row count and `counted` total
    after the switch.
    """
    lake, warehouse = open_locations(spark, source, target)
    release = files.timestamped_name()

    def write_mart(mart: Mart) -> None:
        report = mart.check_columns(mart.compute(lake))
        publishing.write_report(
            mart, report, warehouse.folder(RELEASES_DIR, release, mart.folder)
        )

    parallel_map(spark, MARTS, write_mart)
    return switch_release(spark, warehouse, release=release)


def switch_release(
    spark: SparkSession, target: str | Warehouse, *, release: str
) -> DataFrame:
    """Point the five tables at a stored release, to roll back or to complete an interrupted switch.

    `release` is the name of a folder under `releases`. Raises `FileNotFoundError` if any report is missing or incomplete.
    """
    warehouse = open_warehouse(spark, target)
    paths = {mart: files.join_uri(RELEASES_DIR, release, mart.folder) for mart in MARTS}
    incomplete_folders = [
        mart.folder
        for mart, path in paths.items()
        if not files.is_complete(spark, warehouse.folder(path))
    ]
    if incomplete_folders:
        raise FileNotFoundError(
            f"release {release} lacks {', '.join(incomplete_folders)}"
        )
    for mart, path in paths.items():
        _switch_table_location(mart, warehouse, path)
    return union_all(
        publishing.coverage(mart, warehouse.table(EXTERNAL, mart.table))
        for mart in MARTS
    )


def release_report(mart: Mart, report: DataFrame, warehouse: Warehouse) -> None:
    """Publish a single precomputed report as a new release."""
    path = files.join_uri(RELEASES_DIR, files.timestamped_name(), mart.folder)
    publishing.write_report(mart, mart.check_columns(report), warehouse.folder(path))
    _switch_table_location(mart, warehouse, path)


def _switch_table_location(mart: Mart, warehouse: Warehouse, path: str) -> None:
    publishing.set_current_folder(mart, warehouse, path)
    warehouse.point_table(EXTERNAL, mart.table, mart.ddl, warehouse.folder(path))
