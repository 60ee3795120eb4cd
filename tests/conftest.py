import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import write_table
from tickwright import schemas
from tickwright.operators.timeline import BLOCK_ROWS_SETTING
from tickwright.session import build_session
from tickwright.sources.inputs import input_path


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC with daylight saving time, to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        # On tiny tables, runtime is dominated by task startup, plan compilation and checksum file writes.
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("tickwright tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(directory)
    return directory


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("empty"))
    for name, schema in schemas.INPUTS.items():
        write_table(input_path(directory, name), [], schema)
    return directory


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block size to 40 rows so that small tables exercise the skew handling for high-volume symbols."""
    spark.conf.set(BLOCK_ROWS_SETTING, "40")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample tables with the default block size and the edge-case tables with a tiny block size."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_blocks")
    return request.getfixturevalue(f"{request.param}_dir")
