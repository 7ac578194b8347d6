"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd tables")
    return Path(root)


@pytest.fixture(scope="session")
def tables():
    return lambda name: str(data_dir() / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))
    from wattline.session import build_session
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[8]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": str(ckpt)})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
