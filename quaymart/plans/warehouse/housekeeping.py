"""Find obsolete warehouse folders. Deletion is left to the operator, as they may still have active readers."""

from pyspark.sql import DataFrame, SparkSession

from quaymart.locations import open_warehouse
from quaymart.operators.frames import create_local_df
from quaymart.plans.marts.declarations import MARTS
from quaymart.plans.marts.publishing import get_current_folder
from quaymart.plans.marts.release import RELEASES_DIR
from quaymart.storage import files
from quaymart.storage.versioned import list_superseded_folders
from quaymart.storage.warehouse import MAIN, STAGING, Warehouse


def list_obsolete_folders(spark: SparkSession, target: str | Warehouse) -> DataFrame:
    """List the superseded releases, loads and commits that no new reader will open, with their sizes.

    Releases newer than the published one are excluded because a write may still be in progress.
    """
    warehouse = open_warehouse(spark, target)
    table_uris = files.glob_uris(spark, warehouse.folder(MAIN, "*"))
    obsolete = {
        "earlier_release": _list_superseded_releases(warehouse),
        "earlier_load": [
            folder
            for layer in (STAGING, MAIN)
            for folder in _list_superseded_loads(warehouse, layer)
        ],
        "superseded_commit": [
            folder
            for uri in table_uris
            for folder in list_superseded_folders(spark, uri)
        ],
    }
    rows = [
        (uri, reason, files.get_size_bytes(spark, uri))
        for reason, folders in obsolete.items()
        for uri in folders
    ]
    return create_local_df(
        spark, rows, "folder string, reason string, stored_bytes bigint"
    )


def _list_superseded_loads(warehouse: Warehouse, layer: str) -> list[str]:
    """List the loads older than the active one for each table in a layer. Load folders are named by timestamp."""
    spark = warehouse.spark
    return [
        load_folder
        for table in files.list_names(spark, warehouse.folder(layer))
        if (active_folder := warehouse.loaded_folder(layer, table))
        for load_folder in files.glob_uris(spark, warehouse.folder(layer, table, "*"))
        if load_folder < active_folder
    ]


def _list_superseded_releases(warehouse: Warehouse) -> list[str]:
    """List the releases that predate the oldest one in use. Release names start with a timestamp."""
    releases = files.glob_uris(warehouse.spark, warehouse.folder(RELEASES_DIR, "*"))
    in_use = {
        get_current_folder(mart, warehouse).rpartition("/")[0] for mart in MARTS
    }.intersection(releases)
    return [release for release in releases if in_use and release < min(in_use)]
