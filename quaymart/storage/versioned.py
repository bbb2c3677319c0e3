"""Crash-safe, merge-on-read Parquet tables that support upserts without a full rewrite."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quaymart.operators.sizes import get_shuffle_partitions
from quaymart.storage import files
from quaymart.storage.pointer import Pointer
from quaymart.storage.warehouse import MAIN, Warehouse, quoted

# Partition types: a single commit's changes, all changes since the last snapshot, or a full snapshot.
# For a given commit number they are written in this order, which matches the sort order of their names.
CHANGES = "changes"
MERGED = "merged"
SNAPSHOT = "snapshot"
VERSION = "version"


def latest_by(key: Sequence[str], order_by: str) -> str:
    """Build a `combine` query that deduplicates by `key`, keeping the first row according to `order_by`."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return f"SELECT * FROM (SELECT *, {rank} AS _rank FROM versions) WHERE _rank = 1"


class VersionedTable:
    """A main-layer table with one row per `key`, exposed to SQL readers as the view `name`.

    The view is backed by a regular Spark table, bucketed by the key, in which each commit adds a partition. Versions
    of a key are therefore merged without a shuffle, regardless of the size of the changes. A pointer tracks the live
    partitions, which are immutable. Commits are atomic and repeated commit numbers are ignored, so passing the batch
    id as `commit` gives a stream exactly-once output.

    `combine` is a SQL query that reduces the rows of `versions` to one per key, and must give the same result when
    applied incrementally. By default the latest commit wins. A table without a key supports only `replace`.
    Concurrent writers are not supported.
    """

    # Compact changes into a new snapshot once they reach both this fraction of the current snapshot and this many
    # bytes, which bounds write amplification to a constant factor.
    snapshot_share = 0.25
    snapshot_min_bytes = 128 << 20
    # Until then, compact only the change partitions whenever their count exceeds this limit.
    max_change_folders = 16

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        combine: str | None = None,
    ):
        self.spark = warehouse.spark
        self.uri = warehouse.folder(MAIN, name)
        self.key = list(key)
        self._view = warehouse.table_name(MAIN, name)
        self._table = warehouse.table_name(MAIN, f"{name}_versions")
        self._combine = combine or latest_by(key, f"{VERSION} DESC")
        self._pointer = _pointer(self.spark, self.uri)
        self._buckets = _read_state(self._pointer).get(
            "buckets"
        ) or get_shuffle_partitions(self.spark)

        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = fields.names
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in fields
        )
        by_key = f"BY ({', '.join(key)})"
        bucket_clause = (
            f"CLUSTERED {by_key} SORTED {by_key} INTO {self._buckets} BUCKETS"
            if key
            else ""
        )
        warehouse.create_schema(MAIN)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({columns_ddl}, {VERSION} string) USING parquet "
            f"PARTITIONED BY ({VERSION}) {bucket_clause} LOCATION {quoted(self.uri)}"
        )
        if warehouse.location(MAIN, f"{name}_versions") != self.uri:
            raise ValueError(f"{self._table} belongs to another target")
        self._publish(self._live())

    def last_commit(self) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        return max(map(_parse_commit_number, self._live()), default=-1)

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later commits. Filters on the key are pushed down."""
        return self.spark.table(self._view)

    def replace(self, df: DataFrame, commit: int | None = None) -> None:
        """Overwrite the table with `df`."""
        last_commit = self.last_commit()
        if commit is None or commit > last_commit:
            self._commit(
                df, last_commit + 1 if commit is None else commit, SNAPSHOT, kept=[]
            )

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Upsert `df`, which must have at most one row per key. Cost scales with the input size, not the table size."""
        last_commit = self.last_commit()
        live = self._live()
        if commit is None or commit > last_commit:
            self._commit(
                df,
                last_commit + 1 if commit is None else commit,
                CHANGES if live else SNAPSHOT,
                kept=live,
            )
            self._compact_if_due()

    def _live(self) -> list[str]:
        """Return the live versions: the latest snapshot and subsequent changes, oldest first."""
        return _read_state(self._pointer)["live"]

    def _compact_if_due(self) -> None:
        snapshot, *changes = live = self._live()
        if not changes:
            return
        snapshot_bytes, *change_bytes = (
            files.get_size_bytes(self.spark, _folder(self.uri, version))
            for version in live
        )
        if sum(change_bytes) >= max(
            self.snapshot_share * snapshot_bytes, self.snapshot_min_bytes
        ):
            self._commit(
                self.spark.sql(self._query(live)),
                _parse_commit_number(live[-1]),
                SNAPSHOT,
                kept=[],
            )
        elif len(changes) > self.max_change_folders:
            self._commit(
                self.spark.sql(self._query(changes)),
                _parse_commit_number(live[-1]),
                MERGED,
                kept=[snapshot],
            )

    def _commit(
        self, df: DataFrame, commit: int, partition_type: str, kept: list[str]
    ) -> None:
        version = f"{commit:012d}-{partition_type}"
        target = f"{self._table} PARTITION ({VERSION} = '{version}')"
        if files.exists(self.spark, _folder(self.uri, version)):
            # Clear the output of a failed attempt in a separate step, as Spark cannot overwrite a table it is reading.
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT {', '.join('NULL' for _ in self._columns)} WHERE false"
            )
        output_df = (
            df.repartition(self._buckets, *self.key) if self.key else df
        ).select(self._columns)
        df.sparkSession.sql(
            f"INSERT INTO {target} SELECT * FROM {{stored}}", stored=output_df
        )
        self._pointer.set(
            json.dumps({"buckets": self._buckets, "live": [*kept, version]})
        )
        self._publish([*kept, version])

    def _publish(self, live: list[str]) -> None:
        """Sync the catalog with the pointer. The view is altered rather than replaced, so it stays available."""
        if live:
            partitions = " ".join(
                f"PARTITION ({VERSION} = '{version}')" for version in live
            )
            self.spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partitions}")
        ddl_command = (
            "ALTER" if self.spark.catalog.tableExists(self._view) else "CREATE"
        )
        self.spark.sql(f"{ddl_command} VIEW {self._view} AS {self._query(live)}")

    def _query(self, versions: list[str]) -> str:
        scan_sql = f"SELECT * FROM {self._table} WHERE {VERSION} IN ({', '.join(map(quoted, versions)) or 'NULL'})"
        combined_sql = (
            f"WITH versions AS ({scan_sql}) {self._combine}"
            if len(versions) > 1
            else scan_sql
        )
        return f"SELECT {', '.join(self._columns)} FROM ({combined_sql})"


def list_superseded_folders(spark: SparkSession, uri: str) -> list[str]:
    """List a table's superseded partition directories, which can be expired once in-flight readers have finished."""
    live = _read_state(_pointer(spark, uri))["live"]
    versions = files.list_partition_values(spark, uri, VERSION) if live else []
    return [
        _folder(uri, version)
        for version in versions
        if version < live[-1] and version not in live
    ]


def _pointer(spark: SparkSession, uri: str) -> Pointer:
    return Pointer(spark, files.join_uri(uri, "_live"))


def _read_state(pointer: Pointer) -> dict:
    return json.loads(pointer.get() or '{"live": []}')


def _folder(uri: str, version: str) -> str:
    return files.join_uri(uri, f"{VERSION}={version}")


def _parse_commit_number(version: str) -> int:
    return int(version.partition("-")[0])
