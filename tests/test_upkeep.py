"""Test that merges produce the same tables regardless of batching, replays or interruptions."""

from datetime import timedelta

import pytest
from halfstar.plans import (
    effects_sql,
    upkeep,
    upkeep_sql,
)
from halfstar.plans.common_sql import FEED_CTES
from halfstar.sources.models import load_model
from halfstar.sources.store import Store
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of, run_sql
from tests.faults import stop_at
from tests.tables import NEW_YEAR, generate_edge_case_tables, write_tables


@pytest.fixture
def in_halves(tmp_path):
    """Return a function that splits one edge-case table across two directories, later half first."""

    def write_batches(table_name: str) -> list[str]:
        tables = generate_edge_case_tables()
        rows = sorted(tables[table_name], key=lambda row: row[0])
        split_index = 2 if table_name == "movie_lines" else len(rows) // 2
        batches = {"later": rows[split_index:], "earlier": rows[:split_index]}
        return [
            write_tables(tmp_path / key, **{**tables, table_name: batch})
            for key, batch in batches.items()
        ]

    return write_batches


def test_older_catalogue_file_does_not_overwrite_newer_records(
    spark, odd, in_halves, output
):
    later_dir, earlier_dir = in_halves("movie_lines")
    for input_dir in (later_dir, earlier_dir, later_dir):
        merged_df = upkeep.merge_catalogue(spark, input_dir, output)
    assert_matches_sql(merged_df, odd, upkeep_sql.MERGED_CATALOGUE)
    rejected_df = Store(spark, output).read("rejected_movie_lines").select("line")
    assert_rows_equal(rejected_df, [("x::Bad id::Drama",), ("::No id::Drama",), ("",)])


def test_feed_merge_handles_out_of_order_batches_and_interruption(
    spark, odd, in_halves, output
):
    later_dir, earlier_dir = in_halves("rating_feed")
    upkeep.merge_rating_feed(spark, later_dir, output)
    with stop_at("current_ratings"):
        upkeep.merge_rating_feed(spark, earlier_dir, output)
    for input_dir in (earlier_dir, later_dir):
        upkeep.merge_rating_feed(spark, input_dir, output)
        stored_df = Store(spark, output).read("current_ratings")
        assert_matches_sql(stored_df, odd, upkeep_sql.CURRENT_RATINGS)
    invalid_events_sql = f"WITH {FEED_CTES} SELECT event_id FROM events ANTI JOIN usable_events USING (event_id)"
    rejected_df = Store(spark, output).read("rejected_events")
    assert_matches_sql(rejected_df.select("event_id"), odd, invalid_events_sql)


def test_late_arriving_older_rating_does_not_undo_retraction(spark, tmp_path, output):
    def merge_event(event_id: int, event_type: str, day_offset: int) -> list[tuple]:
        event_time = NEW_YEAR + timedelta(days=day_offset)
        feed = [(event_id, event_type, 1, 1, 2.0, event_time, event_time)]
        input_dir = write_tables(
            tmp_path / str(event_id), ratings=[(1, 1, 5.0)], rating_feed=feed
        )
        return rows_of(
            upkeep.merge_rating_feed(spark, input_dir, output).select("event_id")
        )

    assert [
        merge_event(1, "retract", 5),
        merge_event(2, "rate", 4),
        merge_event(3, "rate", 5),
    ] == [[], [], [(3,)]]


def test_refreshed_genre_effects_equal_a_full_refit(spark, odd, tmp_path, output):
    movies = [row[:3] for row in rows_of(run_sql(odd, upkeep_sql.MERGED_CATALOGUE))]
    updated_dir = write_tables(
        tmp_path / "changed", **{**generate_edge_case_tables(), "movies": movies}
    )
    expected_effects = run_sql(updated_dir, effects_sql.GENRE_EFFECTS).drop_columns(
        "b_basic"
    )
    for _ in range(2):
        upkeep.refresh_genre_effects(spark, odd, output)
        assert_rows_equal(
            load_model(Store(spark, output)).effect("genre").table, expected_effects
        )
