"""Nation and region lookups. Both tables are static and have a few dozen rows, so they are always broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from quaymart.sources.lake import Lake
from quaymart.sources.tables import CUSTOMER, NATION, REGION, SUPPLIER


def read_nations(lake: Lake, join_key: str) -> DataFrame:
    """Return `n_name` by nation key, with the key column renamed to `join_key`."""
    return broadcast(
        lake.read(NATION, "n_nationkey", "n_name").withColumnRenamed(
            "n_nationkey", join_key
        )
    )


def read_nations_with_regions(
    lake: Lake, join_key: str, how: str = "inner"
) -> DataFrame:
    """Return `r_name` and `n_name` by nation key. Use `how="left"` to keep nations without a matching region."""
    regions = lake.read(REGION, "r_regionkey", "r_name").withColumnRenamed(
        "r_regionkey", "n_regionkey"
    )
    nations = lake.read(NATION, "n_nationkey", "n_name", "n_regionkey").join(
        broadcast(regions), "n_regionkey", how
    )
    return broadcast(
        nations.select(col("n_nationkey").alias(join_key), "r_name", "n_name")
    )


def read_customer_nations(lake: Lake, join_key: str, nation_alias: str) -> DataFrame:
    """Return the key (as `join_key`) and nation name (as `nation_alias`) of current customers with a known nation."""
    customers = lake.current(CUSTOMER, "c_nationkey").join(
        read_nations(lake, "c_nationkey"), "c_nationkey"
    )
    return customers.select(
        col("c_custkey").alias(join_key), col("n_name").alias(nation_alias)
    )


def read_supplier_nations(lake: Lake, join_key: str, nation_alias: str) -> DataFrame:
    """Return the key (as `join_key`) and nation name (as `nation_alias`) of current suppliers with a known nation."""
    suppliers = lake.current(SUPPLIER, "s_nationkey").join(
        read_nations(lake, "s_nationkey"), "s_nationkey"
    )
    return suppliers.select(
        col("s_suppkey").alias(join_key), col("n_name").alias(nation_alias)
    )
