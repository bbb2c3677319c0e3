from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from quaymart import Warehouse
from quaymart.locations import open_locations
from quaymart.operators.frames import create_local_df
from quaymart.storage import files
from quaymart.storage.pointer import Pointer
from quaymart.storage.versioned import VersionedTable, list_superseded_folders
from quaymart.storage.warehouse import MAIN

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(warehouse) -> VersionedTable:
    return VersionedTable(warehouse, "items", SCHEMA, ["id"])


def upsert(table: VersionedTable, values: dict, commit: int | None = None) -> None:
    table.upsert(create_local_df(table.spark, values.items(), SCHEMA), commit)


def superseded_versions(table: VersionedTable) -> list[str]:
    return [
        uri.rpartition("=")[2]
        for uri in list_superseded_folders(table.spark, table.uri)
    ]


def read_as_dict(table: VersionedTable) -> dict:
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_read_returns_latest_committed_value_per_key(table, setting, broadcast_limit):
    assert read_as_dict(table) == {}
    upsert(table, {1: "a", 2: "a", None: "a"})
    upsert(table, {2: "b", 3: "b"})
    upsert(table, {3: None, None: "c"})
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        assert read_as_dict(table) == {1: "a", 2: "b", 3: None, None: "c"}


def test_replayed_commit_numbers_are_ignored(table):
    upsert(table, {1: "first"}, commit=0)
    upsert(table, {1: "second"}, commit=1)
    upsert(table, {1: "replayed", 2: "replayed"}, commit=1)
    table.replace(create_local_df(table.spark, [], SCHEMA), commit=0)
    assert read_as_dict(table) == {1: "second"}


def test_failed_write_is_not_visible_and_can_be_retried(spark, table):
    upsert(table, {1: "kept"})
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(5).withColumn("value", raise_error("stopped").cast("string")),
            commit=1,
        )
    assert read_as_dict(table) == {1: "kept"}
    upsert(table, {2: "added"}, commit=1)
    assert read_as_dict(table) == {1: "kept", 2: "added"}


def test_reads_have_snapshot_isolation(table):
    upsert(table, {1: "old"})
    snapshot_df = table.read()
    table.replace(create_local_df(table.spark, [(2, "new")], SCHEMA))
    assert dict(snapshot_df.collect()) == {1: "old"}
    assert read_as_dict(table) == {2: "new"}


def test_small_changes_are_compacted_without_rewriting_snapshot(table):
    table.max_change_folders = 2
    for key in range(7):
        upsert(table, {key: "own", -1: str(key)})
    assert read_as_dict(table) == {-1: "6", **dict.fromkeys(range(7), "own")}
    active_versions = set(
        files.list_partition_values(table.spark, table.uri, "version")
    ) - set(superseded_versions(table))
    assert active_versions == {
        "000000000000-snapshot",
        "000000000005-merged",
        "000000000006-changes",
    }


def test_large_changes_trigger_new_snapshot(table):
    table.snapshot_min_bytes = 0
    upsert(table, {1: "a", 2: "a"})
    upsert(table, {2: "b"})
    assert read_as_dict(table) == {1: "a", 2: "b"}
    assert superseded_versions(table) == [
        "000000000000-snapshot",
        "000000000001-changes",
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_merge_on_read_avoids_shuffle_and_pushes_down_key_filters(table, capsys):
    upsert(table, {1: "a", 2: "a"})
    upsert(table, {2: "b"})
    table.read().filter("id >= 2").explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "GreaterThanOrEqual(id,2)" in plan


def test_commits_are_visible_to_sql_and_recovered_by_new_catalog(
    spark, table, warehouse, reopened, setting
):
    for value in ("first", "second"):
        upsert(table, {1: value})
        assert spark.sql(
            f"SELECT value FROM {warehouse.schema}_main.items"
        ).collect() == [(value,)]
    with setting("spark.sql.shuffle.partitions", "3"):
        reopened_table = VersionedTable(reopened, "items", SCHEMA, ["id"])
        upsert(reopened_table, {1: "third", 2: "new"})
    assert read_as_dict(reopened_table) == {1: "third", 2: "new"}


def test_two_targets_cannot_share_a_table(spark, table, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another target"):
        VersionedTable(
            Warehouse(spark, str(tmp_path / "other"), warehouse.schema),
            "items",
            SCHEMA,
            ["id"],
        )


def test_pointer_skips_truncated_entries_without_scanning_full_history(
    spark, tmp_path, monkeypatch
):
    pointer = Pointer(spark, str(tmp_path))
    assert pointer.get() is None
    for index, entry in enumerate([*["old\n"] * 4997, "whole\n", "cu", ""]):
        (tmp_path / f"{index:012d}").write_text(entry)
    checked_uris, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, uri: checked_uris.append(uri) or original_exists(session, uri),
    )
    assert pointer.get() == "whole" and len(checked_uris) < 25
    pointer.set("next")
    assert pointer.get() == "next"


def test_failed_load_leaves_existing_rows_readable(spark, warehouse, reopened):
    warehouse.replace_table(MAIN, "numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.replace_table(
            MAIN,
            "numbers",
            spark.range(5).withColumn("id", raise_error("stop").cast("bigint")),
        )
    assert warehouse.table(MAIN, "numbers").count() == 3
    assert spark.read.parquet(reopened.loaded_folder(MAIN, "numbers")).count() == 3


@pytest.mark.parametrize(
    "inside", ["", "..", "raw_orders.parquet", "raw_orders.parquet/reports"]
)
def test_rejects_target_overlapping_source(spark, tmp_path, inside):
    with pytest.raises(ValueError, match="overlaps"):
        open_locations(spark, str(tmp_path), f"file://{tmp_path}/{inside}")


def test_accepts_target_that_is_sibling_of_source_tables(spark, tmp_path):
    _, warehouse = open_locations(
        spark, str(tmp_path), f"{tmp_path}/raw_orders.parquet-reports"
    )
    assert warehouse.root == f"file:{tmp_path}/raw_orders.parquet-reports"


def test_rejects_sql_injection_in_schema_name(spark, tmp_path):
    with pytest.raises(ValueError, match="schema name"):
        Warehouse(spark, str(tmp_path), "marts; DROP SCHEMA sales")


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert files.create_scratch_folder(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/work-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "work"
        )
