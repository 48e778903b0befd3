import os
from pathlib import Path

import pytest

from tagloom import scratch
from tagloom.algorithms import bitsets, components, pairing, tag_graph
from tagloom.session import build_session
from tagloom.sources.scorecard import default_scorecard
from tests.sample_tables import generate_edge_case_tables, write_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tagloom-tests",
        settings={
            # maxFailures=2 retries a failed task once, to mimic retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving to verify that results ignore the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(scratch.CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    scratch.clear_scratch()
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def scorecard(spark):
    return default_scorecard(spark)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower every size threshold so that small tables exercise the large-data code paths."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(bitsets, "MAX_TAGS", 2)
    monkeypatch.setattr(pairing, "TILE_SIZE", 6)
    monkeypatch.setattr(tag_graph, "EDGES_PER_SHARD", 4)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
    }
    with session_settings(spark, settings):
        yield
