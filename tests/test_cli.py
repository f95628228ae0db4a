"""Test the CLI by running commands against a shared warehouse, as a scheduler would."""

import pytest

from hooplake.cli import main
from hooplake.reports import FORECASTS, REPORTS
from hooplake.statements import has_statement, load_statement
from tests.compare import assert_matches_sql, run_sql
from tests.rows import write_inbox_file, events

# Run from the CLI, these reports read only ingested games, while their reference SQL reads every game in the feed.
LANDED_ONLY = ("game_flow", "scoring_runs", "period_line_scores", "assist_pairs")


@pytest.fixture(scope="module")
def run(spark, rough_feeds, tmp_path_factory):
    """Build a warehouse named `cli` once and return a function that runs commands against it."""
    warehouse_args = [
        "--warehouse",
        str(tmp_path_factory.mktemp("cli")),
        "--name",
        "cli",
    ]
    main(["build", "--feeds", rough_feeds, *warehouse_args])
    return lambda *args: main([*args, *warehouse_args])


def test_standings_are_printed(run, capsys):
    run("standings", "2025-26")
    assert "Team 1" in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_stored_models_matches_reference_sql(spark, run, rough_feeds, name):
    run("report", name, "--show", "0")
    report_df = spark.table(f"cli_gold.{name}")
    if has_statement(name) and name not in LANDED_ONLY:
        columns, _ = run_sql(load_statement(name), rough_feeds)
        assert_matches_sql(
            report_df.select(*dict(columns)), load_statement(name), rough_feeds
        )


@pytest.mark.parametrize("name", FORECASTS)
def test_train_prints_held_out_metrics(run, capsys, name):
    run("train", name, "--held-out-from", "2025-01-01")
    assert "baseline_log_loss" in capsys.readouterr().out


def test_game_and_inspect_commands_print_results(spark, run, capsys):
    game_id = spark.table("cli_silver.stg_plays").first().game_id
    run("game", game_id)
    assert game_id in capsys.readouterr().out
    run("inspect", "--show", "200")
    assert "total_payment" in capsys.readouterr().out


def test_audit_writes_results_table(spark, run, rough_feeds):
    run("audit", "validate_plays", "--feeds", rough_feeds)
    assert_matches_sql(
        spark.table("cli_audit.validate_plays"),
        load_statement("validate_plays"),
        rough_feeds,
    )


def test_stream_ingests_inbox_files(spark, run, tmp_path):
    run(
        "stream-scoreboard",
        write_inbox_file(tmp_path / "inbox", "play_feed", events("01", 3)),
    )
    assert spark.table("cli_gold.scoreboard").select(
        "gameid", "actionnumber"
    ).collect() == [("01", 3)]


def test_daily_load_uses_run_date(spark, rough_feeds, tmp_path):
    load_args = [
        "--warehouse",
        str(tmp_path),
        "--name",
        "daily",
        "--feeds",
        rough_feeds,
    ]
    main(["load-plays", "--run-date", "2025-12-26", *load_args])
    assert_matches_sql(
        spark.table("daily_raw.plays"), load_statement("daily_load_plays"), rough_feeds
    )


def test_tables_match_reference_sql_after_loads_and_maintenance(
    spark, small_feeds, tmp_path
):
    def run_command(*args):
        main([*args, "--warehouse", str(tmp_path), "--name", "upkeep", "--show", "0"])

    for command in (
        "load-gamelogs --run-date 2025-12-26",
        "catch-up --last-run 2026-04-30 --batch-days 7600",
        "nightly --run-date 2025-12-26",
        "load-week --start 2025-04-14",
        "backfill --last 2025-09-30",
        "resume --today 2026-04-30",
        "nightly-plays --run-date 2025-12-26",
        "repair",
        "reload-days",
        "reload-games",
        "merge-refetches",
        "record-partitions",
    ):
        run_command(*command.split(), "--feeds", small_feeds)
    for command in ("compact", "discover", "run --models stg_plays --full-refresh"):
        run_command(*command.split())

    for table_name, statement_name in (
        ("raw.gamelogs", "reload_gamelog_days"),
        ("silver.stg_gamelogs", "stg_gamelogs_merge"),
    ):
        columns, _ = run_sql(load_statement(statement_name), small_feeds)
        assert_matches_sql(
            spark.table(f"upkeep_{table_name}").select(*dict(columns)),
            load_statement(statement_name),
            small_feeds,
        )
    assert (
        spark.table("upkeep_silver.stg_plays").count()
        == spark.table("upkeep_raw.plays").count()
        > 0
    )


def test_invalid_date_is_rejected_before_execution(tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "load-week",
                "--start",
                "2025-02-30",
                "--warehouse",
                str(tmp_path),
                "--feeds",
                str(tmp_path),
            ]
        )
    assert not list(tmp_path.iterdir())
