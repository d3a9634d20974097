from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up_market
from tests.support import NON_UTC_CONF, LARGE_SCALE_CONF, settings
from wickline.session import get_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The remaining settings reduce per-job overhead, which dominates the runtime on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.shuffle.sort.bypassMergeThreshold": "0",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def abroad(spark: SparkSession) -> Iterator[None]:
    with settings(spark, NON_UTC_CONF):
        yield


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return made_up_market.write(
        tmp_path_factory.mktemp("awkward"), made_up_market.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory) -> str:
    return made_up_market.write(
        tmp_path_factory.mktemp("learnable"), made_up_market.make_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return made_up_market.write(tmp_path_factory.mktemp("empty"), {})
