"""Fixtures for the corpus tests."""

import pytest

from kerbside.llm.bloom import MAX_BYTES_SETTING


@pytest.fixture
def saturated_filters(spark):
    """Cap every Bloom filter at one 64-bit word to simulate saturation by a huge corpus."""
    spark.conf.set(MAX_BYTES_SETTING, "8")
    yield
    spark.conf.unset(MAX_BYTES_SETTING)
