"""Fixture for the smallest test dataset, small enough for brute-force Python reference checks."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir(data_dir: str) -> str:
    return str(Path(data_dir).with_name("sf0.001"))
