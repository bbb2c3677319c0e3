from types import SimpleNamespace

import pytest
from pyspark import SparkConf

from quaymart import Lake
from quaymart.operators.sizes import (
    INITIAL_PARTITIONS_KEY,
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
)
from quaymart.session import shuffle_settings

GB = 1 << 30


def make_fake_session(settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        getConf=lambda: SparkConf(loadDefaults=False).setAll(settings.items())
    )
    return SimpleNamespace(
        sparkContext=context, conf={SHUFFLE_PARTITIONS_KEY: "200"} | settings
    )


@pytest.mark.parametrize(
    ("table_bytes", "partitions"),
    [(GB, None), (1000 * GB, "8000"), (100_000 * GB, "100000")],
)
def test_shuffle_partitions_scale_with_table_size(table_bytes, partitions):
    assert (
        shuffle_settings(make_fake_session({}), table_bytes).get(INITIAL_PARTITIONS_KEY)
        == partitions
    )


@pytest.mark.parametrize("name", [SHUFFLE_PARTITIONS_KEY, INITIAL_PARTITIONS_KEY])
def test_explicit_partition_config_takes_precedence(name):
    assert shuffle_settings(make_fake_session({name: "50"}), 1000 * GB) == {}


def test_get_shuffle_partitions_prefers_initial_partition_count(spark, setting):
    assert get_shuffle_partitions(spark) == 8
    with setting(INITIAL_PARTITIONS_KEY, "640"):
        assert get_shuffle_partitions(spark) == 640


def test_lake_reports_size_of_largest_table(spark, sample_data, tmp_path):
    lineitem_path = sample_data / "sf0.01" / "raw_lineitem.parquet"
    assert (
        Lake(spark, str(lineitem_path.parent)).largest_table_bytes()
        == lineitem_path.stat().st_size
    )
    assert Lake(spark, str(tmp_path)).largest_table_bytes() == 0
