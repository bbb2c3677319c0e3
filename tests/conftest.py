import os
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quaymart import Warehouse
from quaymart.session import DEFAULTS, settings
from tests import lakes


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    test_config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.driver.memory": "4g",
        # The tests run many plans once each, so the optimising JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with SparkSession.builder.master("local[*]").config(
        map=DEFAULTS | test_config
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the generated sf0.001, sf0.01 and sf0.1 lakes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_lake(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory) -> str:
    return lakes.write_lake(
        tmp_path_factory.mktemp("awkward"), **lakes.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    return lakes.write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_lake(tmp_path):
    return partial(lakes.write_lake, tmp_path / "lake")


@pytest.fixture
def target(tmp_path) -> Path:
    """Return the root directory of the `warehouse` fixture."""
    return tmp_path / "target"


@pytest.fixture
def warehouse(spark, target) -> Warehouse:
    return Warehouse(spark, str(target), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def reopened(spark, target) -> Warehouse:
    """Reopen the `warehouse` directory with an empty catalog to simulate a new process."""
    return Warehouse(spark, str(target), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def setting(spark):
    """Return a context manager factory for temporarily overriding one Spark session setting."""
    return lambda name, value: settings(spark, {name: value})


@pytest.fixture
def no_broadcast(setting) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(setting) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs span the shuffle partitions as large tables do."""
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
