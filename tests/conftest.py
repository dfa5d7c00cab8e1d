"""Shared fixtures: the Spark session, data directories and factories for small inputs."""

import os
from pathlib import Path

import pytest

from feedtally import schemas
from feedtally.operators.deliveries import countable_posts
from feedtally.plans import joins
from feedtally.session import build_session
from feedtally.streaming.runner import StreamConfig
from tests import awkward, feed


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "feedtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with a fractional-hour UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings for a single test."""
    overridden_keys = []

    def set_conf(settings: dict[str, object]) -> None:
        overridden_keys.extend(settings)
        for key, value in settings.items():
            spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure, monkeypatch):
    """Force the large-input code paths by disabling broadcast joins and treating most keys as skewed."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MIN_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 3)


@pytest.fixture(scope="session")
def sample_dir():
    """Provide a function that returns the sample data directory for a scale factor, or skips if none is set."""

    def get_sample_dir(scale_factor: float) -> str:
        base_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
            "TEST_DATA_DIR does not name the sample tables"
        )
        return str(Path(base_dir) / f"sf{scale_factor}")

    return get_sample_dir


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return feed.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def archived(spark):
    """Provide a factory for DataFrames of countable archive posts, with delivery IDs assigned in input order."""

    def build(*posts: dict):
        table = feed.arrow_table(feed.archive_rows(posts), schemas.POST_ARCHIVE)
        return countable_posts(spark.createDataFrame(table))

    return build


@pytest.fixture
def config(spark, tmp_path):
    """Return a streaming job config with an empty topic directory that the test can add files to."""
    (tmp_path / "topic").mkdir()
    return StreamConfig(
        *(str(tmp_path / name) for name in ("topic", "output", "checkpoint"))
    )
