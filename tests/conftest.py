from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from feedloom.sources.tables import ParquetWarehouse
from feedloom.streaming.runner import Run
from tests.odd_dataset import write_edge_case_dataset
from tests.oracle import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that rejects implicit cross joins and uses an unusual time zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Xms2g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", params=["sf0.01", "odd rows"])
def any_dir(request, odd_dir):
    """Parametrize over a realistic dataset and a small edge-case dataset with many invalid records and ties."""
    return odd_dir if request.param == "odd rows" else get_data_dir(request.param)
