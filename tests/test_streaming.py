"""Tests for streaming jobs, including recovery from a restart without data loss or duplicates."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratinglab.functions.scale import is_valid_row
from ratinglab.models.bias import fit_bias_model
from ratinglab.queries import streams
from ratinglab.session import session_settings
from ratinglab.sources.replay import replay_log
from ratinglab.sources.scratch import materialize
from ratinglab.sources.tables import FEED_SCHEMA, REQUEST_SCHEMA, create_small_table
from ratinglab.sources.text import read_line_stream
from ratinglab.streaming import ingest, serving, users, volume
from ratinglab.streaming.job import STATE_DEFAULTS, deduplicate_within_batches
from tests.made_up import SECONDS_PER_DAY, create_arrow_table, build_edge_case_tables
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_sql,
    load_sql_definitions,
)

# Query name -> (job class, extra constructor dependency, source tables).
JOBS = {
    "stream_ingest_rating_files": (ingest.RatingFileLoader, "movies", ["rating_lines"]),
    "stream_latest_ratings": (ingest.LatestRatings, None, ["rating_feed"]),
    "stream_movie_popularity": (volume.MoviePopularity, None, ["rating_feed"]),
    "stream_daily_genre_volume": (volume.DailyGenreVolume, "movies", ["rating_feed"]),
    "stream_heavy_rater_alerts": (users.HeavyRaterAlerts, None, ["rating_feed"]),
    "stream_constant_raters": (users.ConstantRaters, None, ["rating_feed"]),
    "stream_rating_sessions": (users.RatingSessions, None, ["rating_feed"]),
    "stream_score_requests": (serving.RequestScorer, "model", ["score_requests"]),
    "stream_error_monitor": (serving.ErrorMonitor, "model", ["rating_feed"]),
    "stream_request_outcomes": (
        serving.RequestOutcomes,
        None,
        ["score_requests", "rating_feed"],
    ),
}


class FileStreamSource:
    """A streaming source directory that receives a table's rows one file at a time."""

    def __init__(self, spark, base_dir: Path, table: str = "rating_feed"):
        self._table = table
        self._numbers = count()
        self._folder = base_dir / table
        self._folder.mkdir()
        if table == "rating_lines":
            self.stream = read_line_stream(spark, str(self._folder))
        else:
            schema = FEED_SCHEMA if table == "rating_feed" else REQUEST_SCHEMA
            self.stream = spark.readStream.schema(schema).parquet(str(self._folder))

    def deliver(self, rows, mtime_s=None):
        path = self._folder / ".incomplete"
        if self._table == "rating_lines":
            path.write_text("".join(f"{line}\n" for *_, line in rows))
        else:
            pq.write_table(create_arrow_table(self._table, rows), path)
        if mtime_s is not None:
            os.utime(path, (mtime_s, mtime_s))
        path.rename(self._folder / f"delivery-{next(self._numbers)}")
        return self.stream


def events(*rows):
    """Build feed rows from (event_id, user_id, rating, epoch_s) tuples, all logged on 1970-01-03."""
    logged_at = datetime.fromtimestamp(2 * SECONDS_PER_DAY, UTC)
    return [
        (event_id, user_id, 1, rating, epoch_s, logged_at)
        for event_id, user_id, rating, epoch_s in rows
    ]


@pytest.fixture(scope="module")
def interrupted_runs(request, odd, tmp_path_factory):
    """Run the selected jobs concurrently over three input batches, injecting a failure in the second."""
    rows_by_table = build_edge_case_tables()
    job_args = {
        None: [],
        "movies": [odd.movies],
        "model": [fit_bias_model(odd.train, odd.movies)],
    }

    def run_with_restart(name, base_dir):
        job_type, dependency, tables = JOBS[name]
        sources = [FileStreamSource(odd.spark, base_dir, table) for table in tables]

        class FailingJob(job_type):
            """Simulates the worst-case failure: after the batch is written, before Spark commits it."""

            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                raise RuntimeError("interrupted")

        def run_batch(job_cls, batch_index):
            job = job_cls(odd.spark, str(base_dir / "job"), *job_args[dependency])
            if job_type is ingest.LatestRatings:
                job.start_from(odd.ratings)
            batches = [rows_by_table[table][batch_index::3] for table in tables]
            return job.catch_up(*map(FileStreamSource.deliver, sources, batches))

        run_batch(job_type, 0)
        with pytest.raises(StreamingQueryException, match="interrupted"):
            run_batch(FailingJob, 1)
        return run_batch(job_type, 2).toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_records(odd, interrupted_runs, name):
    assert_tables_equal(
        interrupted_runs[name].result(),
        run_sql(load_sql_definitions()[name], odd.folder),
    )


def test_events_are_partially_deduplicated_before_shuffle(odd):
    feed_df = odd.rating_feed.where(is_valid_row()).repartition(3)
    deduped_counts = to_multiset(deduplicate_within_batches(feed_df))
    input_counts = to_multiset(feed_df)
    assert deduped_counts.keys() == input_counts.keys()
    assert max(deduped_counts.values()) <= 3 < max(input_counts.values())


def test_alert_is_written_once_when_threshold_is_exceeded(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = users.HeavyRaterAlerts(spark, str(tmp_path / "job"))
    for n_events, expected_counts in ((6, []), (7, [7]), (9, [7])):
        daily_df = job.catch_up(
            source.deliver(events(*((i, 1, 3.0, i) for i in range(n_events))))
        )
        assert [
            alert.n_ratings for alert in job.alerts.read().collect()
        ] == expected_counts
    assert daily_df.first().n_ratings == 9


def test_constant_rater_is_permanently_removed_after_a_different_rating(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path)
    job = users.ConstantRaters(spark, str(tmp_path / "job"))
    assert job.catch_up(source.deliver(events((1, 7, 3.0, 0)))).collect() == [
        (7, 3.0, 1)
    ]
    assert job.catch_up(source.deliver(events((2, 7, 4.0, 0)))).collect() == []
    assert job.catch_up(source.deliver(events((3, 7, 4.0, 0)))).collect() == []


def test_late_event_merges_two_sessions(spark, tmp_path, join_strategy):
    source = FileStreamSource(spark, tmp_path)
    job = users.RatingSessions(spark, str(tmp_path / "job"))
    initial_events = events((1, 7, 1.0, 0), (2, 7, 2.0, 3600), (3, 7, 5.0, 5401))
    assert job.catch_up(source.deliver(initial_events)).count() == 3
    merged_df = job.catch_up(source.deliver(events((4, 7, 3.0, 1800))))
    assert to_multiset(merged_df) == to_multiset(
        [(7, 0, 3600, 3, 2.0), (7, 5401, 5401, 1, 5.0)]
    )


def test_session_can_span_multiple_time_buckets(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = users.RatingSessions(spark, str(tmp_path / "job"), gap_s=2)
    session_events = events(*((i, 7, 3.0, 2 * i) for i in range(-400, 900)))
    assert job.catch_up(source.deliver(session_events[::2])).count() == 650
    assert job.catch_up(source.deliver(session_events)).collect() == [
        (7, -800, 1798, 1300, 3.0)
    ]


@pytest.mark.parametrize("job_type", [users.RatingSessions, users.HeavyRaterAlerts])
def test_batches_do_not_read_or_rewrite_unaffected_weekly_partitions(
    spark, tmp_path, job_type
):
    job = job_type(spark, str(tmp_path))

    def write_batch(batch_id, user_days):
        rows = [
            (user_id, 3.0, day * SECONDS_PER_DAY + second)
            for user_id, day in user_days
            for second in range(7)
        ]
        feed_df = create_small_table(
            spark, events(*((i, *row) for i, row in enumerate(rows))), FEED_SCHEMA
        )
        job.store(materialize(job.transform(feed_df.coalesce(1))), batch_id)

    write_batch(0, [(user_id, day) for user_id in range(50) for day in range(70)])
    unaffected_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != "table_bucket=0"
    }
    # Corrupt these files intentionally so that any attempt to read them fails.
    for path in unaffected_files:
        path.write_bytes(b"unreadable")
    for batch_id in range(1, 18):
        write_batch(batch_id, [(100 + batch_id, 3)])
    later_week_files = set(tmp_path.rglob("table_bucket=[1-9]/*.parquet"))
    assert len(later_week_files) >= 9 and later_week_files <= set(unaffected_files)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert job.read().count() == 50 * 70 + 17


def test_file_with_old_modification_time_is_loaded_once_after_restart(odd, tmp_path):
    source = FileStreamSource(odd.spark, tmp_path, "rating_lines")
    for user_id, mtime_s in ((1, None), (2, SECONDS_PER_DAY), (3, None)):
        job = ingest.RatingFileLoader(odd.spark, str(tmp_path / "job"), odd.movies)
        loaded_df = job.catch_up(source.deliver([(f"{user_id}::9::3::0",)], mtime_s))
    assert sorted(row.user_id for row in loaded_df.collect()) == [1, 2, 3]


def test_unfiltered_parquet_directory_is_replayed_in_place(odd, tmp_path):
    odd.rating_feed.repartition(4).write.parquet(str(tmp_path / "the log"))
    log_df = odd.spark.read.schema(FEED_SCHEMA).parquet(str(tmp_path / "the log"))
    expected = run_sql(load_sql_definitions()["stream_constant_raters"], odd.folder)
    for name, input_df in (
        ("whole", log_df),
        ("filtered", log_df.where(is_valid_row())),
    ):
        result_df = users.ConstantRaters(odd.spark, str(tmp_path / name)).replay(
            input_df
        )
        assert_tables_equal(result_df.toArrow(), expected)
        assert (tmp_path / name / "replay").exists() == (name == "filtered")


def test_late_events_are_written_to_side_output_once(odd, tmp_path):
    job = volume.DailyGenreVolume(odd.spark, str(tmp_path / "job"), odd.movies)
    rows = events(
        (1, 7, 3.0, SECONDS_PER_DAY),
        (2, 7, 4.0, SECONDS_PER_DAY - 1),
        (2, 7, 4.0, SECONDS_PER_DAY - 1),
    )
    daily_df = job.catch_up(FileStreamSource(odd.spark, tmp_path).deliver(rows))
    assert to_multiset(daily_df.drop("rating_day")) == to_multiset(
        [("Drama", 1, 3.0, 0), ("Drama", 0, None, 1)]
    )
    assert [event.event_id for event in job.late_events.read().collect()] == [2]


def test_running_loader_ingests_new_files_and_quarantines_malformed_lines(
    odd, tmp_path
):
    source = FileStreamSource(odd.spark, tmp_path, "rating_lines")
    job = ingest.RatingFileLoader(odd.spark, str(tmp_path / "job"), odd.movies)
    query = job.start(source.stream)
    try:
        # The second line is intentionally malformed.
        source.deliver([("5::9::3::0",), ("5::9::NA::0",)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().collect() == [(5, 9, 3.0, 0, "", "IMAX")]
    assert job.quarantine.read().collect() == [("delivery-0", "5::9::NA::0", "rating")]


def test_replay_runs_in_micro_batches_and_restores_session_config(odd, tmp_path):
    job = volume.MoviePopularity(odd.spark, str(tmp_path))
    query = job.start(
        replay_log(odd.rating_feed, job.folder, "feed", 4), availableNow=True
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 4 and sum(batch_sizes) > 0
    assert all(odd.spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_replay_into_same_directory_is_idempotent(odd, tmp_path):
    for _ in range(2):
        scored_df = streams.stream_score_requests(odd.spark, odd.folder, str(tmp_path))
        assert scored_df.count() == odd.score_requests.count()


def test_small_replay_limits_state_partitions_to_default_parallelism(odd, tmp_path):
    with session_settings(odd.spark, {"spark.sql.shuffle.partitions": "5000"}):
        users.ConstantRaters(odd.spark, str(tmp_path)).replay(odd.rating_feed)
        assert odd.spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    state_partition_dirs = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(state_partition_dirs) == odd.spark.sparkContext.defaultParallelism
