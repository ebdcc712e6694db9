"""A folder of small corpus tables."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def sample_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")
