"""Shared fixtures for the Spark session and the input data directories."""

import os
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from hypothesis import HealthCheck, Phase, settings

from feedmill import storage
from feedmill.operators.joins import BROADCAST_LIMIT_KEY
from feedmill.session import build_session, scoped_settings
from feedmill.sinks.lake import Lake
from tests.awkward_inputs import TABLES
from tests.support import write_inputs

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            # Leave enough memory to decode a 140 MB JSON body late in a long session.
            "spark.driver.memory": "8g",
            # Let the many small queries share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), storage.make_unique_name("test"))


@pytest.fixture
def without_broadcasts(spark):
    """Treat every table as too large to broadcast."""
    broadcast_conf = {
        BROADCAST_LIMIT_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, broadcast_conf):
        yield


@pytest.fixture
def stop_at_next_commit():
    """Return a context manager that fails a job between writing its files and committing them."""

    @contextmanager
    def inject_commit_failure(of: str = ""):
        original_create_marker = storage.create_marker

        def create_marker_or_fail(spark, location):
            if of in location:
                raise OSError("stopped before the commit")
            original_create_marker(spark, location)

        with patch.object(storage, "create_marker", create_marker_or_fail):
            with pytest.raises(Exception, match="stopped before the commit"):
                yield

    return inject_commit_failure


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of generated tables with a few thousand rows each."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the handcrafted edge-case tables and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), TABLES)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
