import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from uptake.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="uptake-tests-")
    session = build_session(
        "uptake-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints,
              "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = _data_root() / "odd"
    if not odd.exists():
        odd = _data_root().parent / "odd"
    if not odd.exists():
        pytest.skip("no odd-rows copy of the tables")
    return str(odd)


@pytest.fixture()
def scratch(spark) -> str:
    from uptake.session import work_dir
    return work_dir(spark, "test")
