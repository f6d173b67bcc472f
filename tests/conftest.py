"""Shared fixtures for the Spark session and source tables."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from cupel.gold.views import GoldSchema
from cupel.session import build_session
from cupel.silver.layer import SilverLayer
from tests.helpers import CLUSTER_LIKE_SETTINGS, settings

TABLE_SETS = ("sf0.001", "awkward", "awkward_like_a_cluster", "empty")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "cupel-tests",
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # Tests run many short queries that finish before the optimising JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages "
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # As on a cluster, Python workers cannot import the library from their working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def silver(spark, tmp_path) -> SilverLayer:
    return SilverLayer(spark, str(tmp_path / "silver"))


@pytest.fixture
def gold(spark) -> GoldSchema:
    return GoldSchema(spark, f"gold_{uuid.uuid4().hex}")


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@contextmanager
def requested_tables(request: pytest.FixtureRequest) -> Iterator[str]:
    """Yield the directory of the table set named by ``request.param``, with its session settings applied."""
    name = request.param.removesuffix("_like_a_cluster")
    is_generated = name in ("awkward", "empty")
    data_dir = (
        request.getfixturevalue(f"{name}_dir")
        if is_generated
        else f"{request.getfixturevalue('data_root')}/{name}"
    )
    with settings(
        request.getfixturevalue("spark"),
        {} if name == request.param else CLUSTER_LIKE_SETTINGS,
    ):
        yield data_dir


@pytest.fixture(params=TABLE_SETS)
def any_tables(request) -> Iterator[str]:
    """Yield the source table directory, parametrized over all table sets."""
    with requested_tables(request) as data_dir:
        yield data_dir
