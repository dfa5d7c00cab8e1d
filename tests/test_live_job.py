"""Tests for the deployed job's startup and runtime behaviour."""

from pathlib import Path

import pytest

from feedtally.queries import result_tables
from tests.feed import T0, post


def test_report_uses_configured_source(spark, empty_dir, configure):
    configure({result_tables.SOURCE: "kafka://made-up-broker"})
    with pytest.raises(ValueError, match="got 'kafka://made-up-broker'"):
        result_tables.live_topic_to_database(spark, empty_dir)
