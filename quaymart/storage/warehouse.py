"""The warehouse that jobs write to: a root directory and the catalog schemas that expose it to SQL readers."""

import re
import uuid
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from quaymart.errors import SchemaValidationError
from quaymart.storage import files
from quaymart.storage.pointer import Pointer

EXTERNAL, STAGING, MAIN = LAYERS = ("external", "staging", "main")
DEFAULT_SCHEMA = "marts"


class Warehouse:
    """Storage under `root`, with external tables in `schema` and internal ones in `<schema>_staging` and `_main`."""

    def __init__(self, spark: SparkSession, root: str, schema: str = DEFAULT_SCHEMA):
        if not re.fullmatch(r"[A-Za-z]\w*", schema, re.ASCII):
            raise ValueError(
                f"a schema name is a letter followed by letters, digits and underscores, not {schema!r}"
            )
        self.spark = spark
        self.root = files.qualify_uri(spark, root)
        self.schema = schema
        self._creating_schema = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse with a unique directory and schema names."""
        return cls(
            spark,
            files.create_scratch_folder(spark, "warehouse"),
            f"marts_{uuid.uuid4().hex[:12]}",
        )

    def folder(self, *segments: str) -> str:
        return files.join_uri(self.root, *segments)

    def write(self, df: DataFrame, *segments: str) -> DataFrame:
        """Overwrite a warehouse directory and return a DataFrame that reads from it."""
        return files.write_parquet(df, self.folder(*segments))

    def table_name(self, layer: str, table: str) -> str:
        """Return the schema-qualified table name."""
        return f"{self._schema_of(layer)}.{table}"

    def has_table(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    def location(self, layer: str, table: str) -> str:
        """Return the storage location of a catalog table."""
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.table_name(layer, table)}"
        ).collect()
        return next(row.data_type for row in metadata if row.col_name == "Location")

    def pointer(self, layer: str, table: str) -> Pointer:
        """Return the pointer to a table's current path relative to the root. It is persisted outside the catalog."""
        return Pointer(self.spark, self.folder("current", layer, table))

    def drop_external(self, table: str) -> None:
        """Drop an external table, keeping its files. Managed tables are rejected to prevent data loss."""
        if not self.has_table(EXTERNAL, table):
            return
        name = self.table_name(EXTERNAL, table)
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, and dropping it could delete its data"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def ensure_table(
        self, layer: str, table: str, ddl: str, location: str
    ) -> DataFrame:
        """Register a Parquet directory as a table without copying data, unless the table already exists."""
        self.create_schema(layer)
        name = self.table_name(layer, table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION {quoted(location)}"
        )
        return self.spark.table(name)

    def point_table(self, layer: str, table: str, ddl: str, location: str) -> DataFrame:
        """Create a table at `location`, or update its location in one catalog operation so it stays available."""
        if not self.has_table(layer, table):
            return self.ensure_table(layer, table, ddl, location)
        name = self.table_name(layer, table)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(location)}")
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def replace_table(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an internal table, which stores its own copy of the data, and return the updated table.

        The table is switched to a new directory only after the write completes, so a failed load leaves it unchanged.
        """
        if (
            self.has_table(layer, table)
            and self.table(layer, table).dtypes != df.dtypes
        ):
            raise SchemaValidationError(
                f"{self.table_name(layer, table)} has other columns than {df.dtypes}"
            )
        path = files.join_uri(layer, table, files.timestamped_name())
        self.write(df, path)
        self.pointer(layer, table).set(path)
        return self.point_table(
            layer, table, ", ".join(map(" ".join, df.dtypes)), self.folder(path)
        )

    def loaded_folder(self, layer: str, table: str) -> str | None:
        """Return the directory of an internal table's last successful load, even if the table is not in the catalog."""
        path = self.pointer(layer, table).get()
        return path and self.folder(path)

    def create_schema(self, layer: str) -> None:
        name = self._schema_of(layer)
        location = quoted(self.folder(layer))
        with self._creating_schema:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")

    def _schema_of(self, layer: str) -> str:
        return self.schema if layer == EXTERNAL else f"{self.schema}_{layer}"


def quoted(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
