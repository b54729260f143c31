import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from curbstar import schemas
from curbstar.plans.queries import create_empty_star
from curbstar.session import get_session
from curbstar.star.store import Star
from curbstar.storage.locations import Location
from tests.awkward_data import generate_edge_case_tables
from tests.support import PRICES, DataSet, create_dataframe

# Hundreds of tiny queries gain nothing from the optimising JIT compiler or from concurrent garbage collection.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    session = get_session(
        "curbstar-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark configs for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample() -> DataSet:
    """A realistic sample dataset with one year of tickets."""
    return DataSet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> DataSet:
    return DataSet.create(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> DataSet:
    return DataSet.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data(request) -> DataSet:
    return request.getfixturevalue(request.param)


@pytest.fixture
def home(spark, tmp_path) -> Location:
    """An unused temporary location with a space in its path."""
    return Location(spark, str(tmp_path / "the home"))


@pytest.fixture
def star(spark) -> Star:
    return create_empty_star(spark)


@pytest.fixture(scope="session")
def fines(spark) -> DataFrame:
    return create_dataframe(spark, PRICES, schemas.FINES)
