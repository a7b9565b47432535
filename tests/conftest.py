from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from botsift.session import build_session, checkpoint_root

    spark = build_session("local[4]", app_name="botsift-tests", shuffle_partitions=4)
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark, str(tmp_path_factory.mktemp("checkpoints")))
    yield spark
    spark.stop()
