"""Tests that cost lookups for a few origins avoid reshuffling the edges or shuffling all stored distances."""

from datetime import UTC, date, datetime

import pytest

from routegraph.streaming import requests
from tests.support import create_edges_df, create_df, to_sorted_tuples


def test_large_batch_joins_only_requested_distances(spark, monkeypatch, tmp_path):
    original_join, row_counts = requests.skew_join, []

    def spy_join(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(requests, "skew_join", spy_join)
    monkeypatch.setattr(
        requests,
        "EdgeLayout",
        lambda *args, **kwargs: pytest.fail("the edges were laid out"),
    )
    monkeypatch.setattr(requests, "MAX_BROADCAST_ROWS", 1)
    job = requests.DailyRequestCostsJob(
        create_edges_df(spark, [("a", f"n{n}", n) for n in range(500)]), str(tmp_path)
    )
    event_time = datetime(2025, 3, 3, 12, tzinfo=UTC)
    job.process(
        create_df(
            spark,
            [
                (n, event_time, "a", dst)
                for n, dst in enumerate(["n7", "n30", "x", None])
            ],
            job.schema,
        ),
        0,
    )
    assert (
        to_sorted_tuples(job.totals()) == [(date(2025, 3, 3), "a", 4, 2, 37)]
        and max(row_counts) == 4
    )
