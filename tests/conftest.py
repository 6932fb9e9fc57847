import os
import tempfile

import pytest

from tierline.session import build_session

TABLES = ["specimens", "log_events", "log_lines", "score_requests", "scored_rows", "train_metrics", "tracking_runs",
          "model_versions", "vector_pairs", "request_labels"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tierline-tests-", dir="/tmp")
    session = build_session("local[*]", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.tierline.lakehouse": f"{scratch}/lakehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def fresh_lake(spark):
    """Point the session at an empty lakehouse for one test."""
    scratch = tempfile.mkdtemp(prefix="tierline-lake-", dir="/tmp")
    previous = spark.conf.get("spark.tierline.lakehouse")
    spark.conf.set("spark.tierline.lakehouse", scratch)
    yield scratch
    spark.conf.set("spark.tierline.lakehouse", previous)
