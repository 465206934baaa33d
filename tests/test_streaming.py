"""Test streaming jobs with late data, duplicate rows, restarts and mid-batch crashes."""

import shutil
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from routegraph.plans.layout import EdgeLayout
from routegraph.sources.batch_table import BatchTable
from routegraph.streaming.changes import HourlyChangeCountsJob, LatestEdgeStateJob
from routegraph.streaming.edge_lines import EdgeIngestJob, IncrementalDistancesJob
from routegraph.streaming.replay import replay
from routegraph.streaming.requests import DailyRequestCostsJob
from tests.support import (
    create_edges_df,
    create_df,
    to_sorted_tuples,
    rows_by_key,
    create_nodes_df,
    physical_plan,
)


def utc_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def ingest_batch(job, rows):
    create_df(job.spark, rows, job.schema).coalesce(2).write.mode("append").parquet(
        f"{job.path}/landing"
    )
    job.catch_up(f"{job.path}/landing")


def ingest_batch_with_crashes(job, rows):
    """Ingest rows, simulating a crash after each new table write and restarting the job each time."""
    original_write = BatchTable.write

    def write_and_crash(table, batch_id, batch_df):
        is_replay = table.has(batch_id)
        original_write(table, batch_id, batch_df)
        if not is_replay:
            raise OSError("made-up power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", write_and_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            ingest_batch(job, rows)
        while True:
            try:
                return job.catch_up(f"{job.path}/landing")
            except StreamingQueryException as error:
                assert "power cut" in str(error)


def test_ingests_each_line_exactly_once(spark, tmp_path):
    job = EdgeIngestJob(spark, str(tmp_path))
    initial_rows = [
        ("f", 1, utc_timestamp(9), "a,b,1"),
        ("f", 2, utc_timestamp(9), "a,b,1"),
        ("f", 3, utc_timestamp(9), "oops"),
    ]
    ingest_batch(job, initial_rows + initial_rows)
    ingest_batch_with_crashes(
        job,
        [
            *initial_rows,
            ("late", 1, utc_timestamp(3), "a,a,-2"),
            ("late", 2, utc_timestamp(3), "a,b,x"),
        ],
    )
    job.compact()
    ingest_batch(job, initial_rows)
    assert rows_by_key(job.edges.read().drop("hour"), 2) == {
        ("f", 1): ("a", "b", 1),
        ("f", 2): ("a", "b", 1),
        ("late", 1): ("a", "a", -2),
    }
    assert rows_by_key(
        job.quarantine.read().select("file_name", "line_no", "reason"), 2
    ) == {
        ("f", 3): "too_few_fields",
        ("late", 2): "weight_not_integer",
    }


def test_late_older_change_does_not_overwrite_newer_state(spark, tmp_path):
    job = LatestEdgeStateJob(spark, str(tmp_path))
    ingest_batch(
        job,
        [
            (5, utc_timestamp(9), utc_timestamp(9), "a", "b", "drop", 4),
            (6, utc_timestamp(9), utc_timestamp(9), "a", "c", "set", 1),
        ],
    )
    job.compact()
    late_rows = [
        (7, utc_timestamp(4), utc_timestamp(10), "a", "b", "set", 2),
        (8, utc_timestamp(9), utc_timestamp(10), "a", "c", "set", 9),
    ]
    ingest_batch_with_crashes(job, late_rows)
    edge_states = rows_by_key(job.links().drop("changed_at"), 2)
    assert edge_states == {("a", "b"): (False, None, 5), ("a", "c"): (True, 9, 8)}


def test_late_changes_update_counts_for_their_event_hour(spark, tmp_path):
    job = HourlyChangeCountsJob(spark, str(tmp_path))
    initial_rows = [
        (1, utc_timestamp(3, 7), utc_timestamp(3, 8), "a", "b", "set", 1),
        (2, utc_timestamp(3, 8), utc_timestamp(3, 8), "a", "b", "drop", None),
    ]
    ingest_batch(job, initial_rows)
    late_rows = [
        (3, utc_timestamp(3, 7, 59), utc_timestamp(8), "a", "b", "drop", None),
        (4, utc_timestamp(3, 7), utc_timestamp(8), "b", "a", "set", 0),
    ]
    ingest_batch_with_crashes(
        job,
        [
            *late_rows,
            initial_rows[0],
            (5, utc_timestamp(3, 9), utc_timestamp(8), "a", "b", "probe", 1),
        ],
    )
    job.compact()
    assert rows_by_key(
        job.hours().withColumn("hour_start", unix_seconds("hour_start"))
    ) == {
        utc_timestamp(3, 7).timestamp(): (2, 1, 2, 2),
        utc_timestamp(3, 8).timestamp(): (0, 1, 1, 0),
    }


def test_distances_are_correct_after_each_batch(spark, tmp_path):
    job = IncrementalDistancesJob(spark, str(tmp_path), "S")
    job.begin_with(create_edges_df(spark, "a,b,5 b,c,5 x,y,1"))
    null_distances = dict.fromkeys("abcxy")
    assert rows_by_key(job.distances()) == null_distances

    ingest_batch(
        job, [("f", 1, utc_timestamp(3), "S,a,1"), ("f", 2, utc_timestamp(3), "S,q")]
    )
    assert rows_by_key(job.distances()) == null_distances | {
        "S": 0,
        "a": 1,
        "b": 6,
        "c": 11,
    }
    job.compact()
    ingest_batch_with_crashes(
        job,
        [
            ("g", 1, utc_timestamp(4), "a,b,-2"),
            ("g", 2, utc_timestamp(4), "c,x,0"),
            ("g", 3, utc_timestamp(4), "S,a,9"),
        ],
    )
    expected = {"S": 0, "a": 1, "b": -1, "c": 4, "x": 4, "y": 5}
    assert rows_by_key(job.distances()) == expected
    ingest_batch(job, [("h", 1, utc_timestamp(5), "z,a,1")])
    assert rows_by_key(job.distances()) == expected | {"z": None}
    assert rows_by_key(job.first_distances()) == null_distances

    with pytest.raises(StreamingQueryException, match="negative cycle"):
        ingest_batch(job, [("i", 1, utc_timestamp(6), "c,a,-4")])


def test_small_batches_do_not_reshuffle_stored_edges(spark, tmp_path, monkeypatch):
    job = IncrementalDistancesJob(spark, str(tmp_path), "0")
    layouts = []
    original_init = EdgeLayout.__init__
    job.begin_with(
        create_edges_df(spark, [(str(n // 10), str(n), 5) for n in range(1, 1000)])
    )
    initial_distances = rows_by_key(job.distances())

    def spy_init(layout, *args, **kwargs):
        original_init(layout, *args, **kwargs)
        layouts.append(layout)

    monkeypatch.setattr(EdgeLayout, "__init__", spy_init)
    ingest_batch(
        job,
        [("f", 1, utc_timestamp(3), "0,42,1"), ("f", 2, utc_timestamp(3), "777,999,0")],
    )
    ingest_batch(
        job,
        [("g", 1, utc_timestamp(4), "420,77,-2"), ("g", 2, utc_timestamp(4), "0,4,2")],
    )
    assert [layout.n_edges for layout in layouts] == [999, 2, 4]
    assert (
        physical_plan(layouts[0].leaving(create_nodes_df(spark, ["0"]))).count(
            "Exchange"
        )
        == 1
    ), "the frontier's"
    improved_distances = {
        node: distance
        for node, distance in rows_by_key(job.distances()).items()
        if distance < initial_distances[node]
    }
    assert len(improved_distances) == 111 + 11 + 1
    assert [
        improved_distances[node]
        for node in ("4", "41", "42", "420", "77", "777", "999")
    ] == [2, 7, 1, 6, 4, 9, 9]

    job.compact()
    for expired_dir in (
        *tmp_path.glob("distances/batch_*"),
        *tmp_path.glob("edges/batch_*"),
    ):
        shutil.rmtree(expired_dir)
    restarted_job = IncrementalDistancesJob(spark, str(tmp_path), "0")
    ingest_batch(restarted_job, [("h", 1, utc_timestamp(5), "0,777,3")])
    assert rows_by_key(
        restarted_job.distances()
    ) == initial_distances | improved_distances | {"777": 3, "999": 3}
    assert rows_by_key(restarted_job.first_distances()) == initial_distances


def test_replay_preserves_arrival_order_of_late_and_duplicate_rows(spark, tmp_path):
    rows = [
        ("f", 1, utc_timestamp(9), "a,b,1"),
        ("g", 1, utc_timestamp(8), "b,c,1"),
        ("late", 1, utc_timestamp(3), "c,d,1"),
        ("f", 1, utc_timestamp(9), "a,b,1"),
    ]
    job = EdgeIngestJob(spark, str(tmp_path / "job"))
    create_df(spark, rows, job.schema).write.parquet(str(tmp_path / "archive"))
    replay(job, spark.read.parquet(str(tmp_path / "archive")), 2)
    batches = [
        to_sorted_tuples(job.edges.batch(batch_id).select("file_name"))
        for batch_id in (0, 1)
    ]
    assert batches == [[("f",), ("g",)], [("late",)]]


@pytest.mark.parametrize("max_stored_origins", [32, 1])
def test_request_totals_count_each_request_once(spark, tmp_path, max_stored_origins):
    job = DailyRequestCostsJob(
        create_edges_df(spark, "a,b,2 b,c,3"), str(tmp_path), max_stored_origins
    )
    initial_rows = [
        (1, utc_timestamp(3, 23), "a", "c"),
        (2, utc_timestamp(3), "a", "a"),
        (3, utc_timestamp(4), "a", None),
        (4, None, "a", "b"),
    ]
    ingest_batch(job, initial_rows)
    ingest_batch_with_crashes(
        job,
        [
            *initial_rows,
            (5, utc_timestamp(3), "a", "b"),
            (6, utc_timestamp(4), "b", "c"),
            (7, utc_timestamp(4), "zz", "zz"),
        ],
    )
    job.compact()
    assert to_sorted_tuples(job.totals()) == [
        (date(2025, 3, 3), "a", 3, 3, 7),
        (date(2025, 3, 4), "a", 1, 0, 0),
        (date(2025, 3, 4), "b", 1, 1, 3),
        (date(2025, 3, 4), "zz", 1, 0, 0),
    ]
