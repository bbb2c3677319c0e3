"""Monitor ingestion volume to detect stalled feeds and duplicate loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from quaymart.locations import Source, open_lake
from quaymart.operators.frames import create_local_df, union_all
from quaymart.parallel import parallel_map
from quaymart.sources.tables import INCREMENTAL_TABLES, LANDED_AT, Table
from quaymart.storage.files import materialize


def landing_volume_by_week(
    spark: SparkSession,
    source: Source,
    *,
    baseline_weeks: int = 8,
    low_factor: float = 3.0,
    high_factor: float = 1.75
) -> DataFrame:
    """Compare each table's weekly ingested row count with the moving average of the preceding weeks.

    Weeks run from the table's first load to the lake's latest load, so stalled feeds are visible. `verdict` is
    'warming_up' until `baseline_weeks` of history exist, 'silent' if no rows landed despite a positive baseline,
    'low' or 'high' if the count deviates by more than the corresponding factor, and otherwise 'usual'.
    `high_factor` defaults to less than 2 so that a week loaded twice is flagged. An empty table is reported as
    'silent' in the lake's latest week, or with a null week if there is none.
    """
    lake = open_lake(spark, source)
    week = col("week_start")
    row_count = col("row_count")
    baseline = col("usual_rows")

    def count_rows_by_week(table: Table) -> DataFrame:
        week_start = trunc(col(LANDED_AT).cast("date"), "week").alias("week_start")
        weekly_counts = (
            lake.read(table, LANDED_AT)
            .groupBy(week_start)
            .agg(count("*").alias("row_count"))
        )
        return weekly_counts.withColumn("table_name", lit(table.raw_name))

    counts = materialize(
        union_all(parallel_map(spark, INCREMENTAL_TABLES, count_rows_by_week)),
        "weekly-counts",
    )
    table_window = Window.partitionBy("table_name").orderBy(week)
    latest_week = counts.agg(F.max(week)).scalar()
    fill_end_week = coalesce(date_sub(lead(week).over(table_window), 7), latest_week)
    filled_counts = (
        counts.select(
            "table_name",
            week.alias("landed_week"),
            row_count,
            fill_end_week.alias("until"),
        )
        .withColumn(
            "week_start",
            explode(sequence("landed_week", "until", expr("INTERVAL 7 DAYS"))),
        )
        .select(
            "table_name",
            week,
            when(week == col("landed_week"), row_count).otherwise(0).alias("row_count"),
        )
    )
    baseline_window = table_window.rowsBetween(-baseline_weeks, -1)
    verdict = (
        when(baseline.isNull(), "warming_up")
        .when((row_count == 0) & (baseline > 0), "silent")
        .when(row_count * low_factor < baseline, "low")
        .when(row_count > baseline * high_factor, "high")
        .otherwise("usual")
    )
    moving_avg = when(
        count("*").over(baseline_window) == baseline_weeks,
        avg(row_count).over(baseline_window),
    )
    table_names = create_local_df(
        spark, [(table.raw_name,) for table in INCREMENTAL_TABLES], "table_name string"
    )
    empty_table_defaults = {
        "week_start": latest_week,
        "row_count": lit(0),
        "verdict": lit("silent"),
    }
    empty_tables = table_names.join(counts, "table_name", "left_anti").withColumns(
        empty_table_defaults
    )
    return union_all(
        [
            filled_counts.withColumn("usual_rows", moving_avg).withColumn(
                "verdict", verdict
            ),
            empty_tables,
        ]
    )
