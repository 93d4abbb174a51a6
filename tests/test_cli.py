"""Tests for the CLI commands, run in sequence on one data directory as an operator would."""

import json
import re
import shutil
from pathlib import Path

import pytest

from playtally import cli
from playtally.catalog import QUERIES
from playtally.models.graph import MODELS
from playtally.specs import spec_sql
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    day,
    run_sql,
    run_spec,
    write_data_dir,
)
from tests.odd_data import generate_edge_case_tables

NAMESPACE = "cli_game"


@pytest.fixture
def folder(odd_dir, tmp_path):
    """Return a data directory with raw events but no event table."""
    return shutil.copytree(
        odd_dir, tmp_path / "game", ignore=shutil.ignore_patterns("game_*")
    )


@pytest.fixture
def run(spark, folder):
    def run_command(*args):
        return cli.main(
            [*map(str, args), "--data-dir", str(folder), "--namespace", NAMESPACE]
        )

    return run_command


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert set(re.findall(r"`(\w+)`", docs)) >= QUERIES.keys()


def test_daily_run_is_noop_when_landing_data_is_missing(run, folder):
    paths_before = sorted(folder.rglob("*"))
    assert run("daily", "--run-date", day(30)) == cli.EXIT_DATA_NOT_READY
    assert sorted(folder.rglob("*")) == paths_before


def test_interrupted_daily_run_completes_on_retry(
    spark, run, odd_dir, tmp_path, stopping, capsys
):
    run("publish", "--first", day(27), "--last", day(28))
    run("ingest", "--mode", "catch-up")
    run("publish", "--first", day(30))
    daily_args = "daily", "--run-date", day(30), "--inventory"
    with stopping(1, into="game_events.parquet/receipts"):
        run(*daily_args)
    capsys.readouterr()
    assert run(*daily_args) == 0
    report = json.loads(capsys.readouterr().out)

    events = run_spec("dedup_first", odd_dir)
    expected_dir = write_data_dir(
        tmp_path / "loaded", **generate_edge_case_tables() | {"game_events": events}
    )
    dau_rows = run_spec("daily_active_users", expected_dir)
    assert report["dau"] > 0
    assert report == {
        "run_date": str(day(30)),
        "files_found": 2,
        "total_bytes": 5,
        "volume_status": "alert",
        "rows_added": sum(row["landing_date"] == day(30) for row in events),
        "table_rows": len(events),
        "dau": sum(row["dau"] for row in dau_rows if row["date"] == day(30)),
        "tests_run": 44,
        "tests_failed": sum(
            not row["passed"] for row in run_spec("quality_suite", expected_dir)
        ),
    }
    for model in MODELS:
        published_df = spark.table(f"{NAMESPACE}.{model.name}")
        assert_same_rows(published_df, run_sql(spec_sql(model.name), expected_dir))
    assert run("test") == cli.EXIT_TESTS_FAILED


def test_maintenance_commands_write_output_tables(run, folder):
    commands = [
        (["publish", "--first", day(30)], "events"),
        (["stream-health"], "live/landing_health"),
        (["stream-ingest"], "game_events.parquet"),
        (
            ["stream", "hourly_revenue", "--source", folder / "game_events.parquet"],
            "live",
        ),
        (["quarantine", "--run-date", day(30)], "quarantine"),
        (["replay"], "game_events.parquet"),
        (["refresh"], "incremental/daily_active_users"),
        (["cluster"], "events_by_user"),
        (["compact"], "events"),
        (["optimize"], "game_events.parquet"),
        (["stream", "live_sessions", "--files-per-batch", 100], "live/live_sessions"),
        (["deliver", "--consumer", folder / "crm"], "crm"),
        (["leftovers"], "_changes/game_events.parquet"),
        (["layout"], "game_events.parquet"),
        (["query", "top_spenders", "--out-dir", folder / "out"], "out/top_spenders"),
    ]
    for args, table_path in commands:
        assert run(*args) == 0
        assert list_data_files(folder / table_path), args
    assert run("erase", "--users", folder / "crm") == 0
    assert not list_data_files(folder / "game_events.parquet")
    assert run("export-json") == 0
    assert list(folder.glob(f"export/date={day(30)}/*.json"))


def test_saved_models_score_later_dates(spark, run, folder, odd_dir):
    shutil.copy(f"{odd_dir}/game_events.parquet", folder)
    run("query", "spend_prediction", "--out-dir", folder / "models")
    run("predict", "spend", "--model-dir", folder / "models", "--run-date", day(30))
    run("query", "player_clusters", "--out-dir", folder / "models")
    run("segment", "--model-dir", folder / "models")
    events = run_spec("stage_events", odd_dir)
    active_user_ids = {row["user_id"] for row in events if row["event_date"] == day(30)}
    assert spark.table(f"{NAMESPACE}.spend_forecast").count() == len(active_user_ids)
    all_user_ids = {row["user_id"] for row in events}
    assert spark.table(f"{NAMESPACE}.player_clusters").count() == len(all_user_ids)
