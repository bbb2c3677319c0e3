"""Read incoming text files as records with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from quaymart.operators.joins import lookup_join
from quaymart.sources.tables import LANDED_AT
from quaymart.storage import files


def read_text_records(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively read the text files in a directory into the landing records schema, one row per line.

    `file_name` is the path relative to `uri`, `entity` its top-level directory and `landed_at` the file's
    modification time in UTC.

    Large files are read as parallel input splits. Each task numbers its own lines, and each split is then offset by
    the line counts of the preceding splits, so no file has to be processed by a single task.
    """
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    prefix = files.join_uri(files.qualify_uri(spark, uri), "")
    lines_df = spark.read.text(uri, recursiveFileLookup=True).select(
        substr(regexp_replace(path, r"^(\w+):///", "$1:/"), lit(len(prefix) + 1)).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("record"),
        convert_timezone(None, lit("UTC"), modified_at).alias(LANDED_AT),
    )
    # Materialize so that both reads below see the same generated positions.
    lines_df = files.materialize(lines_df, "text-lines")

    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_name", "split", (cumulative_lines - col("last")).alias("shift")
    )
    return lookup_join(
        lines_df, files.materialize(offsets_df, "text-splits"), ["file_name", "split"]
    ).select(
        "file_name",
        (col("position") + col("shift")).alias("line_no"),
        regexp_extract("file_name", "^([^/]*)/", 1).alias("entity"),
        "record",
        LANDED_AT,
    )
