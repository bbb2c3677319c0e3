"""The parts report: offers, sizes, prices and costs per supplier nation, part type and container.

The report aggregates joined (offer, part, supplier) rows, not distinct parts. A key with many rows on both sides of
a join fans out into their Cartesian product. Groups containing such a hot key are therefore processed separately,
using row counts as weights instead of expanding the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from quaymart.functions.aggregates import sketched_median
from quaymart.operators.distributions import describe_groups, unpivot_measures
from quaymart.operators.frames import union_all
from quaymart.operators.joins import lookup_join
from quaymart.sources.geography import read_nations
from quaymart.sources.lake import Lake
from quaymart.sources.tables import NATION, PART, PARTSUPP, SUPPLIER
from quaymart.storage.files import materialize

PART_COLUMNS = ("p_partkey", "p_type", "p_container", "p_size", "p_retailprice")
OFFER_COLUMNS = ("ps_partkey", "ps_suppkey", "ps_supplycost")

_GROUP_COLUMNS = ("n_name", "p_type", "p_container")
# A part or supplier key with more rows than this is treated as a hot key.
_HOT_KEY_THRESHOLD = 16


def parts_report(lake: Lake) -> DataFrame:
    """Compute the parts report. Offers without a matching part, supplier or supplier nation are dropped."""
    lake.list_files(PART, PARTSUPP, SUPPLIER, NATION)
    parts = lake.read(PART, *PART_COLUMNS)
    offers = lake.read(PARTSUPP, *OFFER_COLUMNS).toDF(
        "p_partkey", "s_suppkey", "ps_supplycost"
    )
    suppliers = lake.read(SUPPLIER, "s_suppkey", "s_nationkey")
    keys = union_all([parts.select("p_partkey"), suppliers.select("s_suppkey")]).dropna(
        "all"
    )
    hot_keys = materialize(
        keys.groupBy(keys.columns).count().filter(col("count") > _HOT_KEY_THRESHOLD),
        "crowded-keys",
    )
    suppliers = suppliers.join(read_nations(lake, "s_nationkey"), "s_nationkey")

    skewed_aggregates = []
    if not hot_keys.isEmpty():
        skewed_parts, parts = _split_skewed_groups(
            parts, hot_keys, "p_partkey", ["p_type", "p_container"]
        )
        skewed_suppliers, other_suppliers = _split_skewed_groups(
            suppliers, hot_keys, "s_suppkey", ["n_name"]
        )
        weighted_df = _build_weighted_rows(skewed_parts, offers, suppliers).union(
            _build_weighted_rows(parts, offers, skewed_suppliers)
        )
        skewed_aggregates = [
            _aggregate_weighted_rows(materialize(weighted_df, "part-values"))
        ]
        suppliers = other_suppliers
    group_stats = union_all(
        [_aggregate_joined_rows(parts, offers, suppliers), *skewed_aggregates]
    )
    return group_stats.select(
        *(col(name).alias(name.upper()) for name in _GROUP_COLUMNS),
        "parts_count",
        col("price.mean").alias("avg_retailprice"),
        "size",
        col("price.p50").alias("mean_retailprice"),
        col("price.min").alias("min_retailprice"),
        col("price.max").alias("max_retailprice"),
        col("cost.mean").alias("avg_supplycost"),
        col("cost.p50").alias("mean_supplycost"),
        col("cost.min").alias("min_supplycost"),
        col("cost.max").alias("max_supplycost"),
    )


def _aggregate_joined_rows(
    parts: DataFrame, offers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Join the inputs and aggregate in one pass. Every aggregate has a mergeable, bounded buffer."""

    def build_stats_struct(column: str) -> Column:
        agg_funcs = {"mean": avg, "min": F.min, "max": F.max, "p50": sketched_median}
        return struct(
            *(agg_func(column).alias(name) for name, agg_func in agg_funcs.items())
        )

    joined_df = lookup_join(
        lookup_join(offers, suppliers, "s_suppkey"),
        parts,
        "p_partkey",
        keys_like=offers,
    )
    return joined_df.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("parts_count"),
        F.sum("p_size").alias("size"),
        build_stats_struct("p_retailprice").alias("price"),
        build_stats_struct("ps_supplycost").alias("cost"),
    )


def _split_skewed_groups(
    df: DataFrame, hot_keys: DataFrame, join_key: str, group_columns: list[str]
) -> list[DataFrame]:
    """Split `df` into the rows whose group contains a hot key and the remaining rows."""
    skewed_groups = materialize(
        lookup_join(df, hot_keys, join_key, "left_semi")
        .select(group_columns)
        .distinct(),
        "crowded-groups",
    )
    return [
        lookup_join(df, skewed_groups, group_columns, how, null_safe=True)
        for how in ("left_semi", "left_anti")
    ]


def _build_weighted_rows(
    parts: DataFrame, offers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Weight each offer's cost and each part row's price by the number of joined rows it would appear in."""
    supplier_counts = suppliers.groupBy("s_suppkey", "n_name").agg(
        count("*").alias("supplier_rows")
    )
    offers_with_nation = lookup_join(offers, supplier_counts, "s_suppkey")
    part_counts = parts.groupBy("p_partkey", "p_type", "p_container").agg(
        count("*").alias("part_rows")
    )
    weighted_costs = unpivot_measures(
        lookup_join(offers_with_nation, part_counts, "p_partkey", keys_like=offers),
        _GROUP_COLUMNS,
        weights={"cost": col("supplier_rows") * col("part_rows")},
        cost=col("ps_supplycost"),
    )
    offer_counts = offers_with_nation.groupBy("p_partkey", "n_name").agg(
        F.sum("supplier_rows").alias("offers")
    )
    weighted_prices = unpivot_measures(
        lookup_join(parts, offer_counts, "p_partkey"),
        _GROUP_COLUMNS,
        weights={"price": col("offers")},
        tallies={"price": col("offers") * col("p_size")},
        price=col("p_retailprice"),
    )
    return weighted_costs.union(weighted_prices)


def _aggregate_weighted_rows(weighted_df: DataFrame) -> DataFrame:
    group_stats = describe_groups(
        weighted_df, _GROUP_COLUMNS, ["price", "cost"], percents=[50]
    )
    return group_stats.withColumns(
        {"parts_count": col("price.weight"), "size": col("price.tally")}
    )
