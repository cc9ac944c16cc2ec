import os
from pathlib import Path

import pytest

from hemarisk.session import build_session
from tests.support.cohorts import write_edge_case_cohort


@pytest.fixture(scope="session")
def spark():
    # Short jobs finish faster with the JVM's optimizing compiler disabled.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    # Retry failed tasks, as on a cluster.
    session = build_session(
        "local[8,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tables) -> str:
    return str(tables / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_cohort(tmp_path_factory.mktemp("awkward"))
