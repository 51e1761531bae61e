"""The large-input session settings apply to a builder without starting a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from loglens.config import LARGE_INPUT_CONF, configure


def test_configure_sets_options_and_overrides():
    builder = configure(SparkSession.Builder(), {"spark.sql.shuffle.partitions": "123"})
    options = builder._options
    assert options["spark.sql.adaptive.enabled"] == "true"
    assert options["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert options["spark.sql.shuffle.partitions"] == "123"
    assert set(LARGE_INPUT_CONF) <= set(options)
