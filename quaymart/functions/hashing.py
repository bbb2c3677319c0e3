"""Hash fingerprints for comparing wide rows and groups of rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, struct, xxhash64


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit row hash. Spark's hash functions skip nulls, so each column's null flag is hashed as well."""
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))


def rows_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group of rows into an order-independent fingerprint.

    The fingerprint holds the row count and two sums of differently seeded row hashes. The probability of an accidental
    collision is about 2^-128, but it does not protect against deliberately crafted collisions.
    """
    hash_sums = (
        F.sum(row_hash(columns, seed).cast("decimal(20,0)")).alias(f"sum_{seed}")
        for seed in range(2)
    )
    return struct(count("*").alias("rows"), *hash_sums)
