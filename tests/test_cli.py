"""Tests for the command-line interface."""

import json

import pytest

from cargotide import cli
from cargotide.catalog import discover_queries
from tests.comparison import rows
from tests.tables import status, task


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_cli(command_line: str) -> dict:
        cli.main(command_line.split())
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_every_job_and_query_has_help(capsys):
    parser = cli.build_parser()
    for args in (
        [[name] for name in cli.JOBS]
        + [["query", name] for name in discover_queries()]
        + [[], ["query"]]
    ):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: cargotide" in capsys.readouterr().out


def test_streaming_job_applies_window_and_grace_period_options(
    spark, command, tables, output_dir, run
):
    tables.add(
        "logistic_tasks", [task(0), task(1_400), task(999), task(1_500), task(998)]
    )
    metrics = command(
        f"count-tasks --input-path {tables.path('logistic_tasks')} --output-dir {output_dir}"
        f" --state-dir {run.state_dir} --window-ms 1000 --window-grace-ms 500"
    )
    assert metrics["demand_counts"]["late"] == 1
    assert rows(
        spark.read.parquet(f"{output_dir}/demand_counts.parquet"), "required_fleet"
    ) == [(2,)]


def test_batch_job_applies_match_tolerance_option(spark, command, tables, output_dir):
    tables.add("truck_statuses", [status(0), status(60_000)])
    tables.add("logistic_tasks", [task(8_000), task(60_000)])
    statuses_path, tasks_path = tables.paths("truck_statuses", "logistic_tasks")
    command_line = f"backfill-chain --statuses-path {statuses_path} --tasks-path {tasks_path} --output-dir {output_dir}"
    assert (
        command(f"{command_line} --match-tolerance-ms 8000")["supply"]["consumed"] == 2
    )
    assert rows(spark.read.parquet(f"{output_dir}/totals")) == [("A", 1)]
    command(command_line)
    assert rows(spark.read.parquet(f"{output_dir}/totals")) == []


def test_query_result_is_written_to_parquet(spark, command, tables, output_dir):
    command_line = f"query window_size_sweep --data-dir {tables.dir} --output-dir {output_dir} --lengths-ms 10 15"
    assert command(command_line) == {"rows": 2}
    assert rows(spark.read.parquet(f"{output_dir}/window_size_sweep"), "window_ms") == [
        (10,),
        (15,),
    ]
