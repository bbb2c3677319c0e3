"""Data lake reader for Parquet tables under a single root on any Hadoop-compatible file system."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quaymart.operators.versions import get_current_rows
from quaymart.parallel import parallel_map
from quaymart.sources.tables import (
    ALL_TABLES,
    INCREMENTAL_TABLES,
    LANDED_AT,
    LANDING_RECORDS,
    Table,
)
from quaymart.storage import files

RAW_LAYOUT = "raw_{table}.parquet"
PLAIN_LAYOUT = "{table}.parquet"


@dataclass(frozen=True, eq=False)
class Lake:
    """Locates and reads the tables in a data lake.

    `layout` is the template for a table's path under `root`, and `locations` overrides the URI by table name.
    A table's file listing is cached on first read, so all steps of a job see a consistent snapshot while new files
    land. Use `relisted` to pick up the new files.
    """

    spark: SparkSession
    root: str
    layout: str = RAW_LAYOUT
    locations: Mapping[str, str] = field(default_factory=dict)
    _cleaned: frozenset[str] = field(default=frozenset(), repr=False)
    _additions: Mapping[str, str] = field(default_factory=dict, repr=False)
    _filters: tuple[tuple[Table, Column], ...] = field(default=(), repr=False)
    _listed: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def location(self, table: Table) -> str:
        """Return a table's file or directory URI. Landing records precede the raw layer, so have no `raw_` prefix."""
        layout = (
            PLAIN_LAYOUT
            if table is LANDING_RECORDS and self.layout == RAW_LAYOUT
            else self.layout
        )
        return self.locations.get(table.name) or files.join_uri(
            self.root, layout.format(table=table.name)
        )

    def relisted(self) -> "Lake":
        """Return a copy with an empty file listing cache."""
        return replace(self, _listed={})

    def with_locations(self, **locations: str) -> "Lake":
        """Return a copy with the given table URIs overridden and an empty file listing cache."""
        return replace(self.relisted(), locations={**self.locations, **locations})

    def with_additions(self, additions: Mapping[Table, str]) -> "Lake":
        """Return a copy in which each given table also reads from an additional URI with the same schema."""
        additional_uris = {
            self.location(table): uri for table, uri in additions.items()
        }
        return replace(
            self.relisted(), _additions={**self._additions, **additional_uris}
        )

    def paths(self, table: Table) -> list[str]:
        """Return all URIs that contain data for a table."""
        location = self.location(table)
        return (
            [location, self._additions[location]]
            if location in self._additions
            else [location]
        )

    def with_cleaned(self, **locations: str) -> "Lake":
        """Like `with_locations`, for tables that are already deduplicated to the current row per key."""
        return replace(
            self.with_locations(**locations),
            _cleaned=self._cleaned.union(locations.values()),
        )

    def is_cleaned(self, table: Table) -> bool:
        return self.location(table) in self._cleaned

    def largest_table_bytes(self) -> int:
        """Return the storage size in bytes of the largest existing table."""
        existing_uris = (
            uri
            for uri in map(self.location, ALL_TABLES)
            if files.exists(self.spark, uri)
        )
        return max(
            (files.get_size_bytes(self.spark, uri) for uri in existing_uris), default=0
        )

    def landed(
        self,
        *,
        since: date | None = None,
        before: date | None = None,
        tables: Sequence[Table] = INCREMENTAL_TABLES
    ) -> "Lake":
        """Return a copy that filters the given tables to rows with a landing time in [`since`, `before`)."""
        landed_at, bounds = col(LANDED_AT), []
        if since is not None:
            bounds.append(landed_at >= lit(since.isoformat()).cast("timestamp_ntz"))
        if before is not None:
            bounds.append(landed_at < lit(before.isoformat()).cast("timestamp_ntz"))
        return replace(
            self,
            _filters=(
                *self._filters,
                *((table, bound) for table in tables for bound in bounds),
            ),
        )

    def stored(self, table: Table) -> DataFrame:
        """Read a table with its source schema, without casting or renaming columns."""
        location = self.location(table)
        if location not in self._listed:
            self._listed.setdefault(
                location, self.spark.read.parquet(*self.paths(table))
            )
        return self._filtered(table, self._listed[location])

    def list_files(self, *tables: Table) -> None:
        """List the files of several tables in parallel, rather than lazily on first read."""
        parallel_map(self.spark, tables, self.stored)

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream with the declared schema, regardless of file age."""
        location = self.location(table)
        if files.is_file(self.spark, location):
            # The file source requires a directory or glob, so convert a single file path to a matching glob.
            parent_dir, _, file_name = location.rpartition("/")
            location = files.join_uri(parent_dir, "{" + file_name + "}")
        reader = self.spark.readStream.schema(table.delivered_ddl)
        stream_df = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        ).parquet(location)
        return self._filtered(table, stream_df)

    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read the given columns (all by default) as their declared types, keeping duplicates and older versions."""
        return table.conform(self.stored(table), columns)

    def current(self, table: Table, *columns: str) -> DataFrame:
        """Return the key and given columns of the latest row per key. Cleaned tables skip the deduplication shuffle."""
        return self._current(table, self.read(table, *table.key, *columns, LANDED_AT))

    def current_values(
        self, table: Table, *columns: str, **expressions: Column
    ) -> DataFrame:
        """Like `current`, with additional columns derived from any of the table's columns.

        Expressions are evaluated before the shuffle, so compact flags and day counts are shuffled instead of strings.
        """
        source_df = self.stored(table)
        valid_columns = [
            column
            for column in table.columns
            if table.verdict(source_df.schema, column) == "ok"
        ]
        derived = [expr.alias(name) for name, expr in expressions.items()]
        return self._current(
            table,
            table.conform(source_df, valid_columns).select(
                *table.key, *columns, *derived, LANDED_AT
            ),
        )

    def _current(self, table: Table, df: DataFrame) -> DataFrame:
        return (
            df if self.is_cleaned(table) else get_current_rows(df, table.key, LANDED_AT)
        ).drop(LANDED_AT)

    def _filtered(self, table: Table, df: DataFrame) -> DataFrame:
        for filtered_table, condition in self._filters:
            if filtered_table is table:
                df = df.filter(condition)
        return df
