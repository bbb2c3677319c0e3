"""Spark session setup for the CLI, and configuration helpers for jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from quaymart.operators.sizes import (
    INITIAL_PARTITIONS_KEY,
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
)

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE use a shuffled hash join, which avoids sorting, when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the number of orders, so keep it on executor disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each job runs in its own application, so all its queries and batches can share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every column expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STORED_BYTES_PER_PARTITION = 128 << 20
# Beyond this many partitions, tracking shuffle blocks costs more than letting tasks spill.
_MAX_PARTITIONS = 100_000


def start_session(job_name: str) -> SparkSession:
    """Start a session for one job, applying `DEFAULTS` for any keys the deployment does not set.

    The master, the metastore, storage endpoints and credentials all come from the deployment.
    """
    deployment_conf = SparkContext.getOrCreate(
        SparkConf().setAppName(f"quaymart {job_name}")
    ).getConf()
    missing_defaults = {
        key: value
        for key, value in DEFAULTS.items()
        if not deployment_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()


def shuffle_settings(spark: SparkSession, table_bytes: int) -> dict[str, str]:
    """Return config overrides that make the shuffle partitions of a table of this size fit in task memory.

    The result is empty if the deployment sets a partition count or Spark's default is sufficient. The count is an
    initial value; AQE coalesces partitions for smaller shuffles.
    """
    deployment_conf = spark.sparkContext.getConf()
    if deployment_conf.contains(SHUFFLE_PARTITIONS_KEY) or deployment_conf.contains(
        INITIAL_PARTITIONS_KEY
    ):
        return {}
    partitions = min(table_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    return (
        {INITIAL_PARTITIONS_KEY: str(partitions)}
        if partitions > int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        else {}
    )


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the config for a stream's first run: on-disk state and the initial partition count of a batch shuffle."""
    state_store_conf = {
        key: spark.conf.get(key, value)
        for key, value in DEFAULTS.items()
        if ".stateStore." in key
    }
    return state_store_conf | {
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the previous ones on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
