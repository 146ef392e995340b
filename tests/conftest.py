"""Shared fixtures: one local Spark session and the table folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(Path(__file__).resolve().parent.parent), os.environ.get("PYTHONPATH", "")]
)


def _build_session():
    from leadscope.session import build_session

    return build_session("local[4]", "leadscope-tests", shuffle_partitions=4, extra={"spark.leadscope.decodePartitions": "8"})


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = _build_session()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")
