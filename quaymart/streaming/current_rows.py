"""Streaming upsert jobs in which a newer version of a row supersedes the older one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    inline,
    shiftright,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from quaymart.locations import Source, Target, open_locations
from quaymart.operators.ranges import compute_covering_ranges, in_ranges
from quaymart.operators.versions import get_current_rows
from quaymart.plans.processed.cleaning import clean, keyless
from quaymart.sources.geography import read_nations_with_regions
from quaymart.sources.tables import CUSTOMER, LANDED_AT, LINEITEM, Table
from quaymart.storage.versioned import VersionedTable, latest_by
from quaymart.storage.warehouse import Warehouse
from quaymart.streaming.running import (
    AVAILABLE_NOW,
    STREAMS,
    Pace,
    make_append_writer,
    run_queries,
)

# A key range (the `lot` column) groups customers whose keys differ only in this many low-order bits.
_KEY_RANGE_BITS = 14


def stream_processed_lineitem(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean line items as they land, keeping the latest row per key and quarantining rows with missing keys.

    The target table is the only state: each micro-batch is cleaned and upserted without reading earlier data.
    """
    lake, warehouse = open_locations(spark, source, target)
    lineitem_df = lake.stream(LINEITEM, pace.files_per_batch)
    processed_table = _current_rows_table(
        warehouse, "current_lines", LINEITEM, LINEITEM.ddl
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_table.upsert(clean(LINEITEM, batch_df), batch_id)

    run_queries(
        warehouse,
        "processed_lineitem",
        pace,
        table=lineitem_df.writeStream.foreachBatch(upsert_batch),
        rejected=make_append_writer(
            keyless(LINEITEM, lineitem_df),
            warehouse.folder(STREAMS, "processed_lineitem", "rejected"),
        ),
    )
    return processed_table.read()


def stream_customer_balances(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain customer counts and balances per region, nation and segment as customers move between groups.

    Min and max cannot be retracted when a customer leaves a group. Each micro-batch is therefore upserted into a narrow
    table of current accounts, and the affected key ranges are re-aggregated. The report rolls up these partial results.
    """
    lake, warehouse = open_locations(spark, source, target)
    columns = ("c_custkey", "c_nationkey", "c_mktsegment", "c_acctbal", LANDED_AT)
    updates_df = CUSTOMER.conform(lake.stream(CUSTOMER, pace.files_per_batch), columns)
    geography_df = read_nations_with_regions(lake, "c_nationkey")

    def aggregate_balances(range_totals_df: DataFrame) -> DataFrame:
        return (
            range_totals_df.select(inline("groups"))
            .join(geography_df, "c_nationkey")
            .groupBy("r_name", "n_name", "c_mktsegment")
            .agg(
                F.sum("customers").alias("customers_count"),
                try_divide(F.sum("total"), F.sum("balances")).alias("avg_acctbal"),
                F.min("least").alias("min_acctbal"),
                F.max("greatest").alias("max_acctbal"),
            )
        )

    accounts_table = _current_rows_table(
        warehouse, "current_accounts", CUSTOMER, updates_df.schema
    )
    range_totals_table = VersionedTable(
        warehouse,
        "account_lots",
        _aggregate_by_key_range(accounts_table.read()).schema,
        ["lot"],
    )
    report_table = VersionedTable(
        warehouse,
        "customer_balances",
        aggregate_balances(range_totals_table.read()).schema,
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        accounts_table.upsert(
            get_current_rows(batch_df, CUSTOMER.key, LANDED_AT), batch_id
        )
        affected_ranges = compute_covering_ranges(
            batch_df.select(_key_range_id()), "lot"
        )
        key_bounds = [
            (low << _KEY_RANGE_BITS, ((high + 1) << _KEY_RANGE_BITS) - 1)
            for low, high in affected_ranges
        ]
        range_totals_table.upsert(
            _aggregate_by_key_range(
                accounts_table.read().filter(in_ranges("c_custkey", key_bounds))
            ),
            batch_id,
        )
        report_table.replace(aggregate_balances(range_totals_table.read()), batch_id)

    run_queries(
        warehouse,
        "customer_balances",
        pace,
        report=updates_df.writeStream.foreachBatch(apply_batch),
    )
    return report_table.read()


def _key_range_id() -> Column:
    return shiftright("c_custkey", _KEY_RANGE_BITS).alias("lot")


def _aggregate_by_key_range(accounts_df: DataFrame) -> DataFrame:
    """Return one row per key range with its aggregates in `groups`, so upserting the row also drops empty groups."""
    groups_df = accounts_df.groupBy(_key_range_id(), "c_nationkey", "c_mktsegment").agg(
        count("*").alias("customers"),
        count("c_acctbal").alias("balances"),
        F.sum("c_acctbal").alias("total"),
        F.min("c_acctbal").alias("least"),
        F.max("c_acctbal").alias("greatest"),
    )
    return groups_df.groupBy("lot").agg(
        collect_list(struct(*groups_df.columns[1:])).alias("groups")
    )


def _current_rows_table(
    warehouse: Warehouse, name: str, table: Table, schema: StructType | str
) -> VersionedTable:
    """Return a versioned table that keeps the latest row per key by landing time, regardless of batch order."""
    return VersionedTable(
        warehouse, name, schema, table.key, latest_by(table.key, f"{LANDED_AT} DESC")
    )
