"""The customers and suppliers reports: account counts and balance statistics per nation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct

from quaymart.functions.aggregates import sketched_median
from quaymart.operators.joins import join_null_safe
from quaymart.sources.geography import read_nations_with_regions
from quaymart.sources.lake import Lake
from quaymart.sources.tables import CUSTOMER, NATION, REGION, SUPPLIER

CUSTOMER_COLUMNS = ("c_custkey", "c_nationkey", "c_acctbal", "c_mktsegment")
SUPPLIER_COLUMNS = ("s_suppkey", "s_nationkey", "s_acctbal")


def join_customer_geography(lake: Lake) -> DataFrame:
    """Join customers to their nation and region names, dropping unmatched rows."""
    lake.list_files(CUSTOMER, NATION, REGION)
    return lake.read(CUSTOMER, *CUSTOMER_COLUMNS).join(
        read_nations_with_regions(lake, "c_nationkey"), "c_nationkey"
    )


def join_supplier_geography(lake: Lake) -> DataFrame:
    """Join suppliers to their nation and region names, dropping unmatched rows."""
    lake.list_files(SUPPLIER, NATION, REGION)
    return lake.read(SUPPLIER, *SUPPLIER_COLUMNS).join(
        read_nations_with_regions(lake, "s_nationkey"), "s_nationkey"
    )


def customers_report(lake: Lake) -> DataFrame:
    """Compute distinct customer counts and balance statistics per region, nation and market segment."""
    group_cols = ["r_name", "n_name", "c_mktsegment"]
    return _aggregate_accounts(
        join_customer_geography(lake),
        group_cols,
        "c_custkey",
        "c_acctbal",
        "unique_customers_count",
    )


def suppliers_report(lake: Lake) -> DataFrame:
    """Compute distinct supplier counts and balance statistics per region and nation."""
    group_cols = ["r_name", "n_name"]
    return _aggregate_accounts(
        join_supplier_geography(lake),
        group_cols,
        "s_suppkey",
        "s_acctbal",
        "unique_supplers_count",
    )


def _aggregate_accounts(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    balance_col: str,
    count_alias: str,
) -> DataFrame:
    """Count distinct accounts per group and compute balance statistics over all rows, including duplicates.

    The distinct count is aggregated separately; otherwise Spark would build and merge a balance sketch per account.
    """
    grouped = df.groupBy(*(col(name).alias(name.upper()) for name in group_cols))
    balance_stats = grouped.agg(
        avg(balance_col).alias("avg_acctbal"),
        sketched_median(balance_col).alias("mean_acctbal"),
        F.min(balance_col).alias("min_acctbal"),
        F.max(balance_col).alias("max_acctbal"),
    )
    return join_null_safe(
        grouped.agg(count_distinct(key_col).alias(count_alias)),
        balance_stats,
        group_cols,
    )
