"""Skew-tolerant joins of large DataFrames to lookup tables with few rows per key."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, FractionalType, IntegralType, VariantType

from quaymart.operators.frames import create_local_df
from quaymart.operators.sizes import is_broadcastable, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. It affects how the join is partitioned, never its result.
_SKEW_SAMPLE_FRACTION = 0.01
# A hot key is salted into buckets of about a quarter of an average shuffle partition.
_SLICES_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has few rows per key, on columns with the same name on both sides.

    `how` is "inner", "left", "left_semi" or "left_anti". A lookup table within the session's broadcast threshold is
    broadcast. Otherwise, each hot key is salted across several tasks and its lookup rows are replicated for every
    salt value. Adaptive query execution (AQE) cannot handle this skew: it does not split a join whose other side is
    already grouped by the join key, as a deduplicated table is.

    `keys_like` is a DataFrame with roughly the same key distribution as `df` that is cheaper to scan, such as its
    raw source table. With `null_safe`, null keys match each other.
    """
    key_cols = [on] if isinstance(on, str) else list(on)

    def join(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, columns, how)
            if null_safe
            else left.join(right, columns, how)
        )

    if is_broadcastable(lookup_df):
        return join(df, broadcast(lookup_df), key_cols)

    hot_keys = _detect_hot_keys(df if keys_like is None else keys_like, key_cols)
    if not hot_keys:
        return join(df, lookup_df, key_cols)

    # Safe to broadcast: at most two entries per shuffle partition, regardless of data size.
    salt_counts = broadcast(
        create_local_df(df.sparkSession, hot_keys, "_key_hash bigint, _slices int")
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = input_df.join(
            salt_counts, _key_hash(input_df, key_cols) == col("_key_hash"), "left"
        )
        return with_salt_counts.select(*input_df.columns, salt.alias("_slice"))

    salted_df = add_salt(df, zeroifnull(pmod(_deterministic_salt(df), "_slices")))
    replicated_df = add_salt(
        lookup_df, explode(sequence(lit(0), zeroifnull(col("_slices") - 1)))
    )
    return join(salted_df, replicated_df, [*key_cols, "_slice"]).drop("_slice")


def join_null_safe(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality. Each key column appears once in the result."""
    right_aliases = {name: f"_right_{name}" for name in key_cols}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def _key_hash(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Hash the join key, casting integers to bigint so that their width does not affect the hash."""
    integer_cols = [
        field.name
        for field in df.select(*key_cols).schema
        if isinstance(field.dataType, IntegralType)
    ]
    return xxhash64(
        *(
            col(name).cast("bigint") if name in integer_cols else name
            for name in key_cols
        )
    )


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a per-row salt that is stable across task retries.

    A recomputed partition has the same rows, but floating-point sums may round differently and arrays may be
    reordered, so only exact atomic columns are hashed. The partition id is included to spread duplicate rows,
    which would otherwise all get the same salt.
    """
    atomic_fields = [
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    exact_cols = [
        field.name
        for field in atomic_fields
        if not isinstance(field.dataType, FractionalType | VariantType)
    ]
    return F.hash(spark_partition_id(), *exact_cols)


def _detect_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> list[tuple[int, int]]:
    """Return the hash and salt bucket count of every key that would fill more than half a shuffle partition."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample = df.select(_key_hash(df, key_cols).alias("key_hash")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    # The rollup's grand total sorts first, and fewer than 2 * num_partitions keys can exceed the threshold.
    top_counts = (
        sample.rollup("key_hash")
        .count()
        .orderBy(desc("count"), "key_hash")
        .take(2 * num_partitions + 1)
    )
    if not top_counts:
        return []
    rows_per_partition = top_counts[0]["count"] / num_partitions
    return [
        (key_hash, ceil(count / rows_per_partition * _SLICES_PER_PARTITION))
        for key_hash, count in top_counts[1:]
        if count > rows_per_partition / 2
    ]
