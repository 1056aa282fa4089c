from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tracelake.session import build_session
from tracelake.sources.lake import Lake

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with a half-hour offset and DST exposes timezone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "the lake", f"test_{uuid.uuid4().hex}")
