"""Fixtures for the corpus operators."""

import pytest

from playtally.llm import near_duplicates
from playtally.operators.lookup import SMALL_TABLE_BYTES_KEY
from playtally.session import overriding


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark):
    """Run a test with default settings, then with broadcast joins disabled as for large tables."""
    no_broadcast_settings = {
        SMALL_TABLE_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(
        spark, no_broadcast_settings if request.param == "shuffled" else {}
    ):
        yield


@pytest.fixture
def shingle_postings(monkeypatch):
    """Capture the row count of each shingle table stored during a test."""
    counts, original_store = [], near_duplicates.store

    def store_spy(df):
        stored = original_store(df)
        if "shingle" in df.columns:
            counts.append(stored.rows.count())
        return stored

    monkeypatch.setattr(near_duplicates, "store", store_spy)
    return counts
