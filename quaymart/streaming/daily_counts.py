"""Streaming jobs that maintain daily counts and quarantine late or malformed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, when

from quaymart.functions.dates import parse_day
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.ranges import compute_covering_ranges, in_ranges
from quaymart.sources.delimited import is_well_formed
from quaymart.sources.tables import LANDED_AT, LANDING_RECORDS, LINEITEM
from quaymart.storage.versioned import VersionedTable
from quaymart.streaming.running import (
    AVAILABLE_NOW,
    STREAMS,
    Pace,
    make_append_writer,
    make_overwrite_sink,
    run_queries,
)

_FILE_KEY = ("landing_day", "entity", "file_name")
_SUM_FILE_COUNTS_SQL = f"""
SELECT {", ".join(_FILE_KEY)}, sum(record_count) AS record_count, sum(rejected_records) AS rejected_records
FROM versions GROUP BY ALL
"""


def stream_daily_shipments(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    open_days: int = 45,
) -> DataFrame:
    """Aggregate line items by ship date as they land, routing late-arriving rows to a separate sink.

    A row is late if it lands more than `open_days` days after its ship date. Lateness depends on the row's own landing
    time rather than a watermark, so replays are deterministic. The state holds one row per day.
    """
    lake, warehouse = open_locations(spark, source, target)
    lineitem_df = lake.stream(LINEITEM, pace.files_per_batch).withColumn(
        "ship_date", parse_day(col("l_shipdate"))
    )
    is_late = datediff(col(LANDED_AT).cast("date"), "ship_date") > open_days
    daily_totals_df = (
        lineitem_df.filter(isnotnull("ship_date"))
        .groupBy("ship_date")
        .agg(
            count_if(~is_late).alias("line_count"),
            count_if(is_late).alias("late_lines"),
            F.sum(when(~is_late, col("l_extendedprice"))).alias("sum_extendprice"),
        )
    )
    totals_table = VersionedTable(warehouse, "daily_shipments", daily_totals_df.schema)
    run_queries(
        warehouse,
        "daily_shipments",
        pace,
        totals=daily_totals_df.writeStream.outputMode("complete").foreachBatch(
            make_overwrite_sink(totals_table)
        ),
        late=make_append_writer(
            lineitem_df.filter(is_late),
            warehouse.folder(STREAMS, "daily_shipments", "late"),
        ),
    )
    return totals_table.read()


def stream_landing_validation(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate text records as they land, quarantine malformed ones, and maintain counts per day and entity.

    Streaming aggregations cannot count distinct files, so each micro-batch adds to a table of per-file record counts,
    from which the affected days are re-aggregated. The query itself is stateless.
    """
    lake, warehouse = open_locations(spark, source, target)
    records_df = lake.stream(LANDING_RECORDS, pace.files_per_batch)
    landing_day = col(LANDED_AT).cast("date").alias("landing_day")
    is_malformed = ~is_well_formed(col("entity"), col("record"))

    def count_by_file(batch_df: DataFrame) -> DataFrame:
        per_file = batch_df.groupBy(landing_day, "entity", "file_name")
        return per_file.agg(
            count("*").alias("record_count"),
            count_if(is_malformed).alias("rejected_records"),
        )

    files_table = VersionedTable(
        warehouse,
        "landed_files",
        count_by_file(records_df).schema,
        _FILE_KEY,
        _SUM_FILE_COUNTS_SQL,
    )
    daily_table = VersionedTable(
        warehouse,
        "daily_landings",
        _aggregate_daily_counts(files_table.read()).schema,
        _FILE_KEY[:2],
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_table.upsert(count_by_file(batch_df), batch_id)
        is_affected_day = in_ranges(
            "landing_day",
            compute_covering_ranges(batch_df.select(landing_day), "landing_day"),
        )
        daily_table.upsert(
            _aggregate_daily_counts(files_table.read().filter(is_affected_day)),
            batch_id,
        )

    run_queries(
        warehouse,
        "landing_validation",
        pace,
        counts=records_df.writeStream.foreachBatch(apply_batch),
        quarantine=make_append_writer(
            records_df.filter(is_malformed),
            warehouse.folder(STREAMS, "landing_validation", "quarantine"),
        ),
    )
    return daily_table.read()


def _aggregate_daily_counts(file_counts_df: DataFrame) -> DataFrame:
    return file_counts_df.groupBy("landing_day", "entity").agg(
        count("*").alias("file_count"),
        F.sum("record_count").alias("record_count"),
        F.sum("rejected_records").alias("rejected_records"),
    )
