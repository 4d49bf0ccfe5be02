from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "tidewater-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g", "spark.ui.showConsoleProgress": "false"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        ckpt = tempfile.mkdtemp(prefix="tidewater-test-ckpt-")
        s.conf.set("spark.checkpoint.dir", ckpt)
        s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(tmp_path):
    """Write small pandas tables as ``<name>.parquet`` into a fresh folder; returns the folder."""

    def write(**frames: pd.DataFrame) -> str:
        for name, pdf in frames.items():
            pdf.to_parquet(os.path.join(tmp_path, f"{name}.parquet"), index=False)
        return str(tmp_path)

    return write
