"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from halfstar.operators.sittings import find_extendable_sessions
from halfstar.plans.common_sql import FEED_CTES
from halfstar.session import create_small_df
from halfstar.sources.dataset import SCHEMAS
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Store
from halfstar.streaming import activity, activity_sql, files, monitoring, monitoring_sql
from halfstar.streaming.outcomes import match_outcomes, stream_request_outcomes
from halfstar.streaming.outcomes_sql import REQUEST_OUTCOMES
from halfstar.streaming.runner import StreamOptions, deduplicate_arrow_batches
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.faults import stop_at
from tests.tables import (
    NEW_YEAR,
    append_parquet_file,
    generate_edge_case_tables,
    read_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)

# Maps each output table to its streaming job and reference SQL.
STREAMS = {
    "live_movie_effects": (
        monitoring.stream_movie_effects,
        monitoring_sql.LIVE_MOVIE_EFFECTS,
    ),
    "scored_events": (monitoring.stream_score_feed, monitoring_sql.SCORED_EVENTS),
    "daily_errors": (monitoring.stream_daily_error, monitoring_sql.DAILY_ERRORS),
    "standing_ratings": (activity.stream_current_ratings, activity_sql.LATEST_RATINGS),
    "sittings": (activity.stream_rating_sessions, activity_sql.SESSIONS),
    "weekly_top_titles": (activity.stream_top_titles, activity_sql.WEEKLY_TOP_TITLES),
}

SIDE_TABLES = {
    "scored_events": (
        "invalid_events",
        "events ANTI JOIN usable_events USING (event_id)",
    ),
    "daily_errors": ("late_events", "new_ratings WHERE late"),
}


def make_event(event_id: int, offset_minutes: float) -> tuple:
    timestamp = NEW_YEAR + timedelta(minutes=offset_minutes)
    return (event_id, "rate", 1, 2, 4.0, timestamp, timestamp)


@pytest.mark.parametrize("table", STREAMS)
def test_events_are_processed_exactly_once(spark, tmp_path, output, table):
    job, sql = STREAMS[table]
    tables = generate_edge_case_tables()
    feed = tables.pop("rating_feed")
    input_dir = write_tables(tmp_path / "in", rating_feed=feed[0::3], **tables)
    assert_matches_sql(
        job(spark, input_dir, output, ONE_FILE_PER_BATCH), input_dir, sql
    )

    for batch in (feed[1::3], feed[2::3] + feed[:20]):
        append_parquet_file(input_dir, "rating_feed", batch)
    for after_commit in (False, True):
        with stop_at(table, after_commit):
            job(spark, input_dir, output, ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, input_dir, output, ONE_FILE_PER_BATCH), input_dir, sql
    )

    if table in SIDE_TABLES:
        side_table, from_clause = SIDE_TABLES[table]
        side_df = Store(spark, output).read(side_table).select("event_id")
        assert_matches_sql(
            side_df, input_dir, f"WITH {FEED_CTES} SELECT event_id FROM {from_clause}"
        )


def test_outcomes_match_regardless_of_arrival_order(spark, tmp_path, output):
    tables = generate_edge_case_tables()
    feed = tables["rating_feed"]
    requests = tables["score_requests"]
    input_dir = write_tables(
        tmp_path / "in", rating_feed=feed[::2], score_requests=requests[::3]
    )
    stream_request_outcomes(spark, input_dir, output)

    # Delete the commit log so Spark treats the first batch as incomplete and replays it.
    for commit_file in Path(output, "checkpoints/request_outcomes/commits").iterdir():
        commit_file.unlink()
    append_parquet_file(input_dir, "rating_feed", feed)
    append_parquet_file(input_dir, "score_requests", requests)
    outcomes = stream_request_outcomes(spark, input_dir, output)
    assert_matches_sql(outcomes, input_dir, REQUEST_OUTCOMES)


def test_join_keys_that_become_hot_are_still_matched(spark, tmp_path, output):
    feed = [(-1, "rate", 8, 9, 1.0, NEW_YEAR, NEW_YEAR)]
    input_dir = write_tables(
        tmp_path / "in", rating_feed=feed, score_requests=[(-1, 1, 2, NEW_YEAR)]
    )
    stream_request_outcomes(spark, input_dir, output)
    append_parquet_file(
        input_dir, "rating_feed", [make_event(i, i) for i in range(6000)]
    )
    append_parquet_file(
        input_dir, "score_requests", [(i, 8, 9, NEW_YEAR) for i in range(6000)]
    )
    assert_matches_sql(
        stream_request_outcomes(spark, input_dir, output), input_dir, REQUEST_OUTCOMES
    )


@pytest.mark.parametrize("n_requests, n_events", [(1, 6000), (6000, 1)])
def test_hot_join_key_on_either_side_is_spread_across_partitions(
    spark, as_if_large, n_requests, n_events
):
    join_keys = ("0L AS week", "1L AS user_id", "2L AS movie_id")
    timestamp = "timestamp_ntz '2025-01-01'"
    requests = spark.range(n_requests).selectExpr(
        *join_keys, "id request_id", f"{timestamp} requested_at"
    )
    events = spark.range(n_events).selectExpr(
        *join_keys, "id event_id", f"{timestamp} rated_at"
    )
    matches = match_outcomes(materialize(requests), materialize(events))
    partition_sizes = [
        row[1] for row in matches.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2500


def test_arrow_batches_are_deduplicated_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS event_id"
    )
    assert_rows_equal(
        deduplicate_arrow_batches(df),
        [(None,)] * 3 + [(i,) for i in range(30_000) if i % 3],
    )


def test_out_of_order_event_merges_two_sessions(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path / "in",
        rating_feed=[make_event(1, 0), make_event(2, 60), make_event(3, 90.01)],
    )
    assert activity.stream_rating_sessions(spark, input_dir, output).count() == 3
    append_parquet_file(input_dir, "rating_feed", [make_event(4, 30)])
    sessions = activity.stream_rating_sessions(spark, input_dir, output).select(
        "started_at", "n"
    )
    assert_rows_equal(
        sessions, [(NEW_YEAR, 3), (NEW_YEAR + timedelta(minutes=90.01), 1)]
    )


def test_small_batch_reads_only_extendable_sessions(spark, tmp_path, output):
    daily_events = [make_event(day, day * 24 * 60) for day in range(50)]
    input_dir = write_tables(tmp_path / "in", rating_feed=daily_events[:30])
    append_parquet_file(input_dir, "rating_feed", daily_events[30:])
    activity.stream_rating_sessions(spark, input_dir, output, ONE_FILE_PER_BATCH)
    batch_df = create_small_df(
        spark, [make_event(99, 45 * 24 * 60 + 20)], SCHEMAS["rating_feed"]
    )
    extendable_df = find_extendable_sessions(
        Store(spark, output).read("sittings"), batch_df
    )
    assert_rows_equal(
        extendable_df.select("started_at"), [(NEW_YEAR + timedelta(days=45),)]
    )
    assert "GreaterThanOrEqual(day,2025-02-14)" in get_physical_plan(extendable_df)


@pytest.mark.parametrize(
    "job", [activity.stream_current_ratings, activity.stream_rating_sessions]
)
def test_bounded_state_deduplicates_and_quarantines_late_events(
    spark, tmp_path, output, job
):
    day = 24 * 60
    input_dir = write_tables(
        tmp_path / "in", rating_feed=[make_event(1, 0), make_event(2, 9 * day)]
    )
    options = StreamOptions(max_disorder="2 days")
    job(spark, input_dir, output, options)
    next_batch = [
        make_event(2, 9 * day),
        make_event(3, 7 * day + 1),
        make_event(4, 7 * day),
        make_event(5, day),
    ]
    append_parquet_file(input_dir, "rating_feed", next_batch)
    counts = job(spark, input_dir, output, options).withColumnRenamed("n_events", "n")
    assert counts.groupBy().sum("n").first()[0] == 3
    assert_rows_equal(
        Store(spark, output).read("overdue_events").select("event_id"), [(4,), (5,)]
    )


def test_outcomes_match_across_weeks_and_batches(spark, medium, tmp_path, output):
    input_dir = write_tables(tmp_path / "in")
    for is_january in (True, False):
        for name in ("rating_feed", "score_requests"):
            rows = read_rows(medium, name)
            append_parquet_file(
                input_dir,
                name,
                [row for row in rows if (row[-1].month == 1) == is_january],
            )
        outcomes = stream_request_outcomes(spark, input_dir, output)
    assert_matches_sql(outcomes, medium, REQUEST_OUTCOMES)
    assert not Path(output, "checkpoints/request_outcomes/state").exists()


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, output):
    input_dir = write_tables(tmp_path / "in", rating_feed=[make_event(1, 0)])
    options = StreamOptions(interval="100 milliseconds")
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            activity.stream_current_ratings, spark, input_dir, output, options
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(input_dir, "rating_feed", [make_event(2, 1)])
            # The first call may return after a directory listing that began before the file was written.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result().select("event_id", "n_events"), [(2, 2)])


def test_each_file_is_loaded_once(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert files.stream_rating_files(spark, landing_dir, output).collect() == []

    # The malformed lines are synthetic test data.
    (landing_dir / "a.dat").write_bytes(b"1::2::3::0\r\n1::2::3::0\r\n\r\n")
    files.stream_rating_files(spark, landing_dir, output)
    (landing_dir / "b.dat").write_bytes(b"4::5::0.5::60\n4::6::1::120")
    (landing_dir / "c.dat").write_bytes(b"user::movie::rating::time\n")
    with stop_at("ledger"):
        files.stream_rating_files(spark, landing_dir, output, ONE_FILE_PER_BATCH)
    ledger = files.stream_rating_files(spark, landing_dir, output, ONE_FILE_PER_BATCH)

    epoch = datetime(1970, 1, 1)
    minute = timedelta(minutes=1)
    assert_rows_equal(
        ledger,
        [
            ("a.dat", 2, 1, 6.0, epoch, epoch),
            ("b.dat", 2, 0, 1.5, epoch + minute, epoch + 2 * minute),
            ("c.dat", 0, 1, 0.0, None, None),
        ],
    )
    store = Store(spark, output)
    assert_rows_equal(
        store.read("loaded_ratings").select("movie_id"), [(2,), (2,), (5,), (6,)]
    )
    assert_rows_equal(
        store.read("quarantined_lines").select("reason"), [("blank",), ("user_id",)]
    )
