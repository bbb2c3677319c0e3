"""Match streaming orders to their line items by landing time.

A stream-stream join evicts rows older than its watermark, but a late file can change an order's first landing time
and shift its whole match window. Landings are therefore logged as narrow rows, partitioned by landing time and
sorted by order key. Each micro-batch recomputes the orders it affects, reading only their key ranges from the
partitions around their first landing times. The cost per batch scales with batch size, not with history length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
    when,
)

from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import union_all
from quaymart.operators.joins import lookup_join
from quaymart.operators.ranges import compute_covering_ranges, in_ranges
from quaymart.operators.versions import has_non_null_key
from quaymart.sources.tables import LANDED_AT, LINEITEM, ORDERS
from quaymart.storage.versioned import VersionedTable
from quaymart.streaming.running import AVAILABLE_NOW, STREAMS, Pace, run_queries

_JOB = "order_line_match"
_MATCHES_DDL = "o_orderkey bigint, first_landed_at timestamp_ntz, matched_lines bigint, first_line_at timestamp_ntz"
_DAYS_PER_PARTITION = 60


def stream_order_line_match(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    limit_hours: int = 1440
) -> DataFrame:
    """Count the line items that land within `limit_hours` of each order's first landing, to flag unmatched orders."""
    lake, warehouse = open_locations(spark, source, target)
    log_path = warehouse.folder(STREAMS, _JOB, "landings")
    matches_table = VersionedTable(
        warehouse, "order_line_matches", _MATCHES_DDL, ["o_orderkey"]
    )
    headers, lines = (
        lake.stream(table, pace.files_per_batch)
        .filter(has_non_null_key(table.key))
        .select(*table.key, LANDED_AT)
        for table in (ORDERS, LINEITEM)
    )
    # After the union, order headers are the rows with a null line number.
    landings = union_all([headers, lines.withColumnRenamed("l_orderkey", "o_orderkey")])
    match_interval = make_dt_interval(hours=lit(limit_hours))
    first_landed_at = col("first_landed_at")
    window_start = first_landed_at - match_interval
    window_end = first_landed_at + match_interval

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.filter(isnotnull("l_linenumber")).withColumn(
            "period", _partition_period(col(LANDED_AT))
        )
        # A replayed batch appends duplicate rows, which do not affect minimum timestamps or distinct counts.
        new_lines.sort("period", "o_orderkey", "l_linenumber").write.parquet(
            log_path, "append", "period"
        )

        in_key_ranges = in_ranges(
            "o_orderkey", compute_covering_ranges(batch_df, "o_orderkey")
        )
        affected_orders = warehouse.write(
            _get_first_landing_times(
                batch_df, matches_table.read().filter(in_key_ranges)
            ),
            STREAMS,
            _JOB,
            "touched_orders",
        )
        periods = (
            affected_orders.select(
                explode(
                    sequence(
                        _partition_period(window_start), _partition_period(window_end)
                    )
                )
            )
            .distinct()
            .collect()
        )
        log_df = spark.read.schema(new_lines.schema).parquet(log_path)
        match_stats = (
            lookup_join(
                log_df.filter(
                    in_key_ranges & col("period").isin([row[0] for row in periods])
                ),
                affected_orders,
                "o_orderkey",
            )
            .filter(col(LANDED_AT).between(window_start, window_end))
            .groupBy("o_orderkey")
            .agg(
                count_distinct("l_linenumber").alias("matched_lines"),
                F.min(LANDED_AT).alias("first_line_at"),
            )
        )
        matches_table.upsert(
            affected_orders.join(match_stats, "o_orderkey", "left").fillna(
                {"matched_lines": 0}
            ),
            batch_id,
        )

    run_queries(
        warehouse, _JOB, pace, matches=landings.writeStream.foreachBatch(process_batch)
    )
    return matches_table.read()


def _partition_period(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / _DAYS_PER_PARTITION)


def _get_first_landing_times(
    batch_df: DataFrame, existing_matches: DataFrame
) -> DataFrame:
    """Return `first_landed_at` for each order in the batch, excluding orders whose header has not arrived yet."""
    header_landed_at = when(isnull("l_linenumber"), col(LANDED_AT))
    batch_orders = batch_df.groupBy("o_orderkey").agg(
        F.min(header_landed_at).alias("in_batch")
    )
    joined = batch_orders.join(existing_matches, "o_orderkey", "left")
    return joined.select(
        "o_orderkey", least("in_batch", "first_landed_at").alias("first_landed_at")
    ).dropna()
