"""Tests for the command-line interface."""

import pytest

from halfstar import cli
from halfstar.jobs import JOBS
from halfstar.sources.archives import ArchiveMembers
from halfstar.streaming.runner import StreamOptions
from tests.compare import assert_rows_equal
from tests.tables import write_tables


def parse_job_arguments(command: str) -> dict:
    return cli.get_job_arguments(cli.build_parser().parse_args(command.split()))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_into_typed_arguments():
    assert parse_job_arguments(
        "tune_factor_model in --output-dir out --ranks 2 3 --penalties 1"
    ) == {
        "output_dir": "out",
        "ranks": [2, 3],
        "penalties": [1.0],
    }
    assert parse_job_arguments("stream_top_titles in --files-per-batch 5")[
        "options"
    ] == StreamOptions(5)
    assert parse_job_arguments("prepare_rating_sets in --ratings r.dat")[
        "members"
    ] == ArchiveMembers("r.dat")


def test_runs_job_and_writes_result(spark, tmp_path, output):
    folder = write_tables(
        tmp_path / "in", ratings=[(1, 1, 2.5), (2, 1, 2.5), (2, 2, 4.0)]
    )
    cli.main(
        ["count_given_ratings", folder, "--values", "2.5", "3", "--result", output]
    )
    assert_rows_equal(spark.read.parquet(output), [("2.5", 2), ("3", 0)])
