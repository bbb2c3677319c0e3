"""Ingest delivered text files and parse their records into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import union_all
from quaymart.operators.joins import lookup_join
from quaymart.parallel import run_concurrently
from quaymart.sources.delimited import (
    LINEITEM_RECORDS,
    ORDER_RECORDS,
    RecordFormat,
    split_fields,
)
from quaymart.sources.lake import Lake
from quaymart.sources.tables import LANDING_RECORDS
from quaymart.sources.text_files import read_text_records
from quaymart.storage import files
from quaymart.storage.warehouse import Warehouse


def land_text_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Number the lines of the source text files and append them to the target's landing records.

    The source has one directory per entity. Previously landed lines are skipped, so the job is idempotent and
    a stream of the landing records sees each line once. The target can then serve as the source of the validation
    and ingest jobs. Returns all landing records in the target.
    """
    drop_zone, warehouse = open_locations(spark, source, target)
    if files.uris_overlap(spark, drop_zone.root, warehouse.root):
        raise ValueError(
            f"target {warehouse.root} overlaps the source {drop_zone.root}"
        )
    landing_path = Lake(spark, warehouse.root).location(LANDING_RECORDS)
    reader = spark.read.schema(LANDING_RECORDS.ddl)
    records_df = read_text_records(spark, drop_zone.root)
    if files.exists(spark, landing_path):
        file_names_df = files.materialize(
            records_df.select("file_name").distinct(), "dropped-files"
        )
        existing_df = lookup_join(
            reader.parquet(landing_path), file_names_df, "file_name", "left_semi"
        )
        records_df = records_df.join(
            existing_df, list(LANDING_RECORDS.key), "left_anti"
        )
    records_df.write.mode("append").parquet(landing_path)
    return reader.parquet(landing_path)


def ingest_order_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Parse delivered order files into a typed table, and quarantine invalid records."""
    return ingest(ORDER_RECORDS, *open_locations(spark, source, target))


def ingest_lineitem_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Parse delivered line item files into a typed table, and quarantine invalid records."""
    return ingest(LINEITEM_RECORDS, *open_locations(spark, source, target))


def ingest(record_format: RecordFormat, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite `ingested/<entity>` with the accepted records and `quarantine/<entity>` with the rejected ones.

    Returns one row per record, read back from both outputs: its file name, line number and validation status
    (`verdict`), plus its typed fields if it was accepted.
    """
    record = col("record")
    records_df = lake.read(LANDING_RECORDS).filter(
        col("entity") == record_format.entity
    )
    parsed_df = accepted_records(record_format, records_df, "file_name", "line_no")
    rejected_df = (
        records_df.filter(~record_format.accepts(record))
        .select(
            "file_name",
            "line_no",
            "record",
            record_format.verdict(record).alias("verdict"),
        )
        .hint("rebalance")
    )
    accepted_df, quarantined_df = run_concurrently(
        lake.spark,
        lambda: warehouse.write(parsed_df, "ingested", record_format.entity),
        lambda: warehouse.write(rejected_df, "quarantine", record_format.entity),
    )
    results_df = union_all(
        [accepted_df.withColumn("verdict", lit("ok")), quarantined_df]
    )
    return results_df.select("file_name", "line_no", "verdict", *record_format.fields)


def accepted_records(
    record_format: RecordFormat, records_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return `passthrough_columns` and the typed fields of the records that pass format validation."""
    return (
        records_df.filter(record_format.accepts(col("record")))
        .withColumn("texts", split_fields(col("record")))
        .select(*passthrough_columns, *record_format.typed_fields(col("texts")))
    )
