import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duewatch.operators import skew
from duewatch.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_warehouse

# Force conditions that small test data would not trigger: shuffle joins, many partitions,
# split input files, and a time zone that once skipped a whole day.
_STRESS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16384",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "Pacific/Apia",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    jvm_opts = f"-XX:+UseParallelGC -Duser.timezone=America/New_York -Dderby.system.home={tmp_dir}"
    conf = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.driver.extraJavaOptions": jvm_opts,
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
    }
    return build_session("local[*, 2]", conf)


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that exercises large-data execution paths regardless of input size."""
    session = spark.newSession()
    for key, value in _STRESS_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session", autouse=True)
def hot_keys_in_small_tables():
    """Disable sampling and lower the skew threshold so a few dozen rows count as a hot key."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "_SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "_MIN_HOT_ROWS", 20)
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {scale}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))
