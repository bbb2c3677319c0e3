"""Detect heavy-hitter join keys in the raw tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, isnull

from quaymart.locations import Source, open_lake
from quaymart.operators.frames import union_all
from quaymart.operators.frequent import find_frequent_values
from quaymart.sources.tables import LINEITEM, ORDERS, PARTSUPP
from quaymart.storage.files import materialize

JOIN_KEYS = {
    LINEITEM: ("l_orderkey", "l_partkey", "l_suppkey"),
    ORDERS: ("o_custkey",),
    PARTSUPP: ("ps_suppkey",),
}


def approx_heavy_join_keys(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """Find the order, customer, supplier and part keys that account for a large share of a raw table's rows.

    Returns every value whose frequency in its column is at least `share`, and none below `share / 2`. Frequencies
    are underestimated by less than `share / 4`. These bounds are deterministic, not probabilistic.
    """
    lake = open_lake(spark, source)
    num_counters = ceil(4 / share)
    summaries = (
        find_frequent_values(lake.read(table, *keys), keys, num_counters)
        for table, keys in JOIN_KEYS.items()
    )
    counts = materialize(union_all(summaries), "key-counts")
    totals = counts.filter(isnull("key_value")).select(
        "column_name", col("estimated_rows").alias("total_rows")
    )
    return (
        counts.filter(isnotnull("key_value"))
        .join(broadcast(totals), "column_name")  # one row per column
        .filter(col("estimated_rows") >= col("total_rows") * (share * 3 / 4))
    )
