"""Helpers for checking broadcast eligibility and reading the shuffle partition count."""

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a frame with about as many rows as its inputs is within `spark.sql.autoBroadcastJoinThreshold`.

    Spark sizes a join as the product of its sides, which rules out even a tiny table once a nation name has been
    joined on. The size of all its input files is the other bound. PySpark has no public way to either figure.
    """
    query_execution = df._jdf.queryExecution()
    leaves = query_execution.analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        input_bytes <= threshold
        or query_execution.optimizedPlan().stats().sizeInBytes() <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions in a batch shuffle before AQE coalesces the small ones."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
