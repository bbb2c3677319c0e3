"""Reports on suppliers and the parts they supply."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lead,
    row_number,
    size,
    struct,
    when,
    year,
)

from quaymart.functions.aggregates import total
from quaymart.functions.dates import delivery_days
from quaymart.functions.prices import net_price
from quaymart.locations import Source, Target, open_lake, open_locations
from quaymart.operators.components import connected_components
from quaymart.operators.joins import lookup_join
from quaymart.operators.versions import has_non_null_key
from quaymart.plans.marts.declarations import PARTS_MART
from quaymart.plans.marts.publishing import published
from quaymart.sources.geography import read_nations, read_supplier_nations
from quaymart.sources.tables import LINEITEM, PART, PARTSUPP, SUPPLIER
from quaymart.storage.files import materialize


def cheapest_supply_nation(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return the cheapest nation and next-lowest cost per part type and container in the published parts report.

    Ties are broken by ascending nation name. Each window partition holds at most one row per nation.
    """
    costs = (
        published(PARTS_MART, *open_locations(spark, source, target))
        .filter(isnotnull("min_supplycost"))
        .select(
            *(
                col(name).alias(name.lower())
                for name in ("P_TYPE", "P_CONTAINER", "N_NAME", "min_supplycost")
            )
        )
    )
    cost_window = Window.partitionBy("p_type", "p_container").orderBy(
        "min_supplycost", "n_name"
    )
    unbounded_window = cost_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = costs.select(
        "*",
        lead("min_supplycost").over(cost_window).alias("next_supplycost"),
        count("*").over(unbounded_window).alias("nation_count"),
        row_number().over(cost_window).alias("place"),
    )
    return ranked.filter(col("place") == 1).drop("place")


def supplier_delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate current line items by supplier: total value, average delivery time, late deliveries and returns."""
    lake = open_lake(spark, source)
    line_items = lake.current_values(
        LINEITEM,
        "l_suppkey",
        price=col("l_extendedprice"),
        days=delivery_days(),
        late=col("l_receiptdate") > col("l_commitdate"),
        returned=col("l_returnflag") == "R",
    )
    measures = {
        "line_count": count("*"),
        "sum_extendprice": F.sum("price"),
        "delivery_days": avg("days"),
        "late_lines": count_if("late"),
        "returned_lines": count_if("returned"),
    }
    return (
        line_items.filter(isnotnull("l_suppkey"))
        .groupBy("l_suppkey")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(read_supplier_nations(lake, "l_suppkey", "n_name"), "l_suppkey", "left")
        .select("l_suppkey", "n_name", *measures)
    )


def part_sourcing_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the supplier count, nation count, available quantity and cheapest offer for each current part.

    Helps identify parts with one supplier or none. Offers are included only if the supplier exists and has a nation.
    """
    lake = open_lake(spark, source)
    suppliers = (
        lake.current(SUPPLIER, "s_nationkey")
        .join(read_nations(lake, "s_nationkey"), "s_nationkey", "left_semi")
        .withColumnRenamed("s_suppkey", "ps_suppkey")
    )
    offers = lake.current(PARTSUPP, "ps_availqty", "ps_supplycost")
    priced_offer = when(
        isnotnull("ps_supplycost"), struct("ps_supplycost", "ps_suppkey")
    )
    sourcing_stats = (
        lookup_join(offers, suppliers, "ps_suppkey", keys_like=lake.stored(PARTSUPP))
        .groupBy(col("ps_partkey").alias("p_partkey"))
        .agg(
            count("*").alias("supplier_count"),
            # collect_set avoids the shuffle of a distinct count, and holds at most a few dozen known nations.
            size(collect_set("s_nationkey")).cast("bigint").alias("nation_count"),
            F.sum("ps_availqty").alias("total_availqty"),
            F.min(priced_offer).alias("cheapest"),
        )
    )
    return (
        lake.current(PART, "p_retailprice")
        .join(sourcing_stats, "p_partkey", "left")
        .fillna({"supplier_count": 0, "nation_count": 0})
        .withColumn("min_supplycost", col("cheapest.ps_supplycost"))
        .withColumn("cheapest_suppkey", col("cheapest.ps_suppkey"))
        .drop("cheapest")
    )


def supply_margin_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the revenue, supply cost and margin of shipped line items by supplier nation and ship year."""
    lake = open_lake(spark, source)
    line_items = lake.current_values(
        LINEITEM,
        "l_partkey",
        "l_suppkey",
        ship_year=year("l_shipdate"),
        quantity=col("l_quantity"),
        revenue=net_price(),
    ).dropna()
    offers = lookup_join(
        lake.current(PARTSUPP, "ps_supplycost").filter(isnotnull("ps_supplycost")),
        read_supplier_nations(lake, "ps_suppkey", "n_name"),
        "ps_suppkey",
        keys_like=lake.stored(PARTSUPP),
    ).withColumnsRenamed({"ps_partkey": "l_partkey", "ps_suppkey": "l_suppkey"})
    return (
        lookup_join(
            line_items.drop(*LINEITEM.key),
            offers,
            ["l_partkey", "l_suppkey"],
            keys_like=lake.stored(LINEITEM),
        )
        .groupBy("n_name", "ship_year")
        .agg(
            count("*").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            F.sum(col("quantity") * col("ps_supplycost")).alias("supply_cost"),
        )
        .withColumn("margin", col("revenue") - col("supply_cost"))
    )


def supplier_pools(spark: SparkSession, source: Source) -> DataFrame:
    """Group suppliers into pools: the connected components of the graph of suppliers that share a part.

    Each supplier of a part is linked only to that part's lowest supplier key. This yields the same components as
    linking all pairs, with one edge per offer. Each part is attributed to its lowest supplier key, so it is counted
    once in its pool.
    """
    offers = (
        open_lake(spark, source)
        .read(PARTSUPP, *PARTSUPP.key)
        .filter(has_non_null_key(PARTSUPP.key))
    )
    min_supplier_per_part = offers.groupBy("ps_partkey").agg(
        F.min("ps_suppkey").alias("leader")
    )
    edges = materialize(
        lookup_join(
            offers.distinct(), min_supplier_per_part, "ps_partkey", keys_like=offers
        )
        .groupBy("ps_suppkey", "leader")
        .agg(count_if(col("ps_suppkey") == col("leader")).alias("led_parts")),
        "supplier-links",
    )
    components = connected_components(
        edges.select("ps_suppkey", "leader")
    ).withColumnRenamed("node", "ps_suppkey")
    members = materialize(
        edges.groupBy("ps_suppkey")
        .agg(F.sum("led_parts").alias("led_parts"))
        .join(components, "ps_suppkey"),
        "pool-members",
    )
    pools = members.groupBy("component").agg(
        F.min("ps_suppkey").alias("pool_id"),
        count("*").alias("pool_suppliers"),
        total("led_parts").alias("pool_parts"),
    )
    return lookup_join(members, pools, "component").select(
        "ps_suppkey", "pool_id", "pool_suppliers", "pool_parts"
    )
