"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))



@pytest.fixture(scope="session")
def spark():
    from loadcast.session import local_session

    yield local_session("loadcast-tests", cores=4, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from ``TEST_DATA_DIR``)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")
