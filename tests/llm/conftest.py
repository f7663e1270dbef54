"""Settings that force small test tables through the large-table code paths."""

import pytest

from flagfall.llm import tables

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    for key, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_TABLE_SETTINGS:
        spark.conf.unset(key)
