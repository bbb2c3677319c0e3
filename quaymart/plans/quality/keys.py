"""Validate the primary keys and referential integrity of the raw tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from quaymart.functions.aggregates import total, sum_where
from quaymart.functions.hashing import row_hash
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import union_all
from quaymart.operators.versions import has_non_null_key
from quaymart.parallel import parallel_map
from quaymart.sources import tables
from quaymart.sources.lake import Lake
from quaymart.sources.tables import INCREMENTAL_TABLES, LANDED_AT, Table


class ForeignKey(NamedTuple):
    """Columns of `child` that reference the primary key of `parent`."""

    child: Table
    columns: tuple[str, ...]
    parent: Table


FOREIGN_KEYS = (
    ForeignKey(tables.NATION, ("n_regionkey",), tables.REGION),
    ForeignKey(tables.CUSTOMER, ("c_nationkey",), tables.NATION),
    ForeignKey(tables.SUPPLIER, ("s_nationkey",), tables.NATION),
    ForeignKey(tables.ORDERS, ("o_custkey",), tables.CUSTOMER),
    ForeignKey(tables.PARTSUPP, ("ps_partkey",), tables.PART),
    ForeignKey(tables.PARTSUPP, ("ps_suppkey",), tables.SUPPLIER),
    ForeignKey(tables.LINEITEM, ("l_orderkey",), tables.ORDERS),
    ForeignKey(tables.LINEITEM, ("l_partkey",), tables.PART),
    ForeignKey(tables.LINEITEM, ("l_suppkey",), tables.SUPPLIER),
    ForeignKey(tables.LINEITEM, ("l_partkey", "l_suppkey"), tables.PARTSUPP),
)


def validate_raw_keys(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count null, duplicate and conflicting keys per incremental table, since duplicate keys inflate the reports."""
    lake, warehouse = open_locations(spark, source, target)
    findings = parallel_map(
        spark, INCREMENTAL_TABLES, lambda table: _check_primary_key(lake, table)
    )
    return warehouse.write(union_all(findings), "validation", "keys")


def validate_raw_references(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count rows with null or orphaned foreign keys, which the reports drop or leave without a nation."""
    lake, warehouse = open_locations(spark, source, target)
    findings = parallel_map(
        spark, FOREIGN_KEYS, lambda foreign_key: _check_foreign_key(lake, foreign_key)
    )
    return warehouse.write(union_all(findings), "validation", "references")


def _check_primary_key(lake: Lake, table: Table) -> DataFrame:
    """Count a table's null, duplicate and changed keys.

    Changes are detected by comparing row hashes, so sixteen bytes per key are shuffled instead of full rows.
    """
    raw_df = lake.stored(table)
    content_hash = row_hash(
        [name for name in raw_df.columns if name.lower() not in (*table.key, LANDED_AT)]
    )
    key_stats_df = (
        raw_df.select(*table.key, content_hash.alias("content"))
        .groupBy(*table.key)
        .agg(
            count("*").alias("rows"),
            (F.min("content") != F.max("content")).alias("changed"),
        )
    )
    has_key = has_non_null_key(table.key)
    return key_stats_df.agg(
        lit(table.raw_name).alias("table_name"),
        total("rows").alias("row_count"),
        sum_where(~has_key, "rows").alias("keyless_rows"),
        count_if(has_key).alias("distinct_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(has_key & col("changed")).alias("changed_keys"),
        coalesce(F.max(when(has_key, col("rows"))), lit(0)).alias("max_rows_per_key"),
    )


def _check_foreign_key(lake: Lake, foreign_key: ForeignKey) -> DataFrame:
    """Count the null and orphaned values of a foreign key.

    Both sides are reduced to one row per key before the join to avoid skew from hot keys.
    """
    child, columns, parent = foreign_key
    child_counts_df = _count_rows_per_value(lake, child, columns)
    parent_keys_df = (
        lake.read(parent, *parent.key)
        .toDF(*columns)
        .distinct()
        .withColumn("known", lit(True))
    )
    is_orphan = has_non_null_key(columns) & isnull("known")
    return child_counts_df.join(parent_keys_df, list(columns), "left").agg(
        lit("+".join(columns)).alias("reference_name"),
        lit(parent.raw_name).alias("parent_table"),
        total("rows").alias("row_count"),
        sum_where(~has_non_null_key(columns), "rows").alias("null_rows"),
        sum_where(is_orphan, "rows").alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def _count_rows_per_value(
    lake: Lake, table: Table, columns: tuple[str, ...]
) -> DataFrame:
    """Count rows per distinct value of `columns`.

    Columns that belong to a composite foreign key are rolled up from its counts to reuse its scan and shuffle.
    """
    widest_key = max(
        (fk.columns for fk in FOREIGN_KEYS if set(columns) <= set(fk.columns)), key=len
    )
    counts_df = (
        lake.read(table, *widest_key).groupBy(*widest_key).agg(count("*").alias("rows"))
    )
    return (
        counts_df
        if widest_key == columns
        else counts_df.groupBy(*columns).agg(F.sum("rows").alias("rows"))
    )
