"""Reconcile the reports with the raw rows, each of which is dropped, counted once, or duplicated by join fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from quaymart.errors import ReconciliationError
from quaymart.functions.aggregates import total
from quaymart.functions.dates import month_label, month_start
from quaymart.locations import Source, Target, open_lake, open_locations
from quaymart.operators.frames import union_all
from quaymart.operators.joins import join_null_safe, lookup_join
from quaymart.parallel import run_concurrently
from quaymart.plans.marts import publishing
from quaymart.plans.marts.declarations import LINEITEMS_MART, ORDERS_MART, PARTS_MART
from quaymart.sources.geography import read_nations, read_nations_with_regions
from quaymart.sources.lake import Lake
from quaymart.sources.tables import (
    CUSTOMER,
    LINEITEM,
    ORDERS,
    PART,
    PARTSUPP,
    SUPPLIER,
    Table,
)

# The other two reports count distinct keys, which cannot be reconciled by summing per-row fan-out.
_ROW_COUNTING_MARTS = (ORDERS_MART, LINEITEMS_MART, PARTS_MART)


def reconcile_marts_to_raw(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count the raw rows that each report drops due to unmatched join keys or multiplies due to duplicate keys.

    Expected totals are computed from the raw keys alone and written as a validation report. Raises
    `ReconciliationError` if a published report has a different total because it is stale or corrupt.
    """
    lake, warehouse = open_locations(spark, source, target)

    def get_mart_totals() -> dict[str, int]:
        reports = publishing.get_or_build_reports(_ROW_COUNTING_MARTS, lake, warehouse)
        totals_df = union_all(map(publishing.coverage, _ROW_COUNTING_MARTS, reports))
        return dict(totals_df.select("table_name", "counted").collect())

    reconciliation_df, actual = run_concurrently(
        spark,
        lambda: warehouse.write(
            _reconcile_row_counts(lake), "validation", "report_accounts"
        ),
        get_mart_totals,
    )
    expected = dict(reconciliation_df.select("table_name", "counted_rows").collect())
    diffs = [
        f"{name} counts {actual[name]}, not {expected[name]}"
        for name in actual
        if actual[name] != expected[name]
    ]
    if diffs:
        raise ReconciliationError(
            f"published reports disagree with the lake: {'; '.join(diffs)}"
        )
    return reconciliation_df


def orders_without_nation(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the orders that have no nation in the orders report, by customer key and reason."""
    lake = open_lake(spark, source)
    orders_df = (
        lake.read(ORDERS, "o_custkey", "o_totalprice")
        .groupBy("o_custkey")
        .agg(count("*").alias("orders"), F.sum("o_totalprice").alias("price"))
    )
    nation_error = when(isnull("c_nationkey"), "no_nation_key").when(
        isnull("n_name"), "unknown_nation"
    )
    customers_df = (
        lake.read(CUSTOMER, "c_custkey", "c_nationkey")
        .join(read_nations(lake, "c_nationkey"), "c_nationkey", "left")
        .groupBy(col("c_custkey").alias("o_custkey"), nation_error.alias("fault"))
        .agg(count("*").alias("customer_rows"))
    )
    reason = (
        when(isnull("o_custkey"), "no_customer_key")
        .when(isnull("customer_rows"), "unknown_customer")
        .otherwise(col("fault"))
    )
    fanout = coalesce("customer_rows", lit(1))
    classified_df = orders_df.join(customers_df, "o_custkey", "left").select(
        "o_custkey",
        reason.alias("reason"),
        (col("orders") * fanout).alias("orders_count"),
        (col("price") * fanout).alias("sum_order_price"),
    )
    return classified_df.filter(isnotnull("reason"))


def cleaning_impact_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's order count and value in the orders report with the same metrics from cleaned orders."""
    lake = open_lake(spark, source)
    month = month_start("o_orderdate").alias("o_month")
    raw_df = (
        _read_orders_with_fanout(lake, "o_orderdate", "o_totalprice")
        .groupBy(month)
        .agg(
            F.sum("weight").alias("raw_count"),
            F.sum(col("o_totalprice") * col("weight")).alias("raw_value"),
        )
    )
    cleaned_df = (
        lake.current(ORDERS, "o_orderdate", "o_totalprice")
        .groupBy(month)
        .agg(
            count("*").alias("clean_count"), F.sum("o_totalprice").alias("clean_value")
        )
    )
    joined_df = join_null_safe(raw_df, cleaned_df, ["o_month"], "left").fillna(
        {"clean_count": 0}
    )
    return joined_df.withColumn("o_month", month_label("o_month"))


def _reconcile_row_counts(lake: Lake) -> DataFrame:
    geography_fanout = isnotnull("n_name").cast("bigint")
    return union_all(
        [
            _reconcile_table(
                "customers",
                _with_geography(lake, CUSTOMER, "c_nationkey"),
                geography_fanout,
            ),
            _reconcile_table(
                "suppliers",
                _with_geography(lake, SUPPLIER, "s_nationkey"),
                geography_fanout,
            ),
            _reconcile_table("orders", _read_orders_with_fanout(lake), col("weight")),
            _reconcile_table("lineitems", lake.stored(LINEITEM), lit(1)),
            _reconcile_table("part", _read_offers_with_fanout(lake), col("weight")),
        ]
    )


def _reconcile_table(table_name: str, df: DataFrame, fanout: Column) -> DataFrame:
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("source_rows"),
        count_if(fanout == 0).alias("dropped_rows"),
        count_if(fanout > 1).alias("multiplied_rows"),
        total(fanout).alias("counted_rows"),
    )


def _with_geography(lake: Lake, table: Table, nation_key: str) -> DataFrame:
    return lake.read(table, nation_key).join(
        read_nations_with_regions(lake, nation_key), nation_key, "left"
    )


def _count_rows_per_key(
    df: DataFrame, key: str, join_key: str, count_column: str
) -> DataFrame:
    return df.groupBy(col(key).alias(join_key)).agg(count("*").alias(count_column))


def _read_orders_with_fanout(lake: Lake, *columns: str) -> DataFrame:
    fanout_df = _count_rows_per_key(
        lake.read(CUSTOMER, "c_custkey"), "c_custkey", "o_custkey", "weight"
    )
    return lookup_join(
        lake.read(ORDERS, "o_custkey", *columns), fanout_df, "o_custkey", "left"
    ).fillna({"weight": 1})


def _read_offers_with_fanout(lake: Lake) -> DataFrame:
    offers = lake.read(PARTSUPP, *PARTSUPP.key)
    parts = _count_rows_per_key(
        lake.read(PART, "p_partkey"), "p_partkey", "ps_partkey", "part_rows"
    )
    with_nation = lake.read(SUPPLIER, "s_suppkey", "s_nationkey").join(
        read_nations(lake, "s_nationkey"), "s_nationkey"
    )
    suppliers = _count_rows_per_key(
        with_nation, "s_suppkey", "ps_suppkey", "supplier_rows"
    )
    joined = lookup_join(
        lookup_join(offers, parts, "ps_partkey", "left"),
        suppliers,
        "ps_suppkey",
        "left",
        keys_like=offers,
    )
    return joined.withColumn(
        "weight", coalesce(col("part_rows") * col("supplier_rows"), lit(0))
    )
