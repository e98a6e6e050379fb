import os
import shutil

import pytest

from hazecast.jobs.workspace import Workspace
from hazecast.operators.ordered import BLOCK_ROWS_SETTING
from hazecast.plans import dataset
from hazecast.session import build_session
from tests.awkward_tables import write_awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with a half-hour offset and DST to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def shared_feature_tables(tmp_path_factory):
    """Cache the feature table that many queries share: build it once per data directory and copy it for each query."""
    original_load = dataset.load_readings
    cache_dirs = {}

    def load_cached(workspace: Workspace, readings) -> None:
        if (input_files := tuple(readings.inputFiles())) not in cache_dirs:
            cache_dirs[input_files] = tmp_path_factory.mktemp("built")
            original_load(
                Workspace(workspace.spark, str(cache_dirs[input_files])), readings
            )
        shutil.copytree(cache_dirs[input_files], workspace.folder, dirs_exist_ok=True)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataset, "load_readings", load_cached)
        yield


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block size so that any series longer than 20 rows is split into multiple blocks."""
    spark.conf.set(BLOCK_ROWS_SETTING, "20")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture(params=["awkward_data", "small_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
