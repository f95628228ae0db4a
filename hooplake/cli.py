"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from hooplake import reports
from hooplake.functions.seasons import REGULAR_SEASON
from hooplake.ingest import compaction, gamelogs, plays
from hooplake.ingest.game_folders import GameFolders
from hooplake.ingest.repair import repair_lake
from hooplake.learning.forecasts import HOLDOUT_START_DATE
from hooplake.plans import builds, lookup, runs
from hooplake.plans.standings import season_overview
from hooplake.quality import queries as audits
from hooplake.quality.inspection import inspect_models
from hooplake.session import build_session
from hooplake.sources import queries as sources
from hooplake.sources.feeds import Feeds
from hooplake.sources.listing import upsert_partition_list
from hooplake.sources.warehouse import (
    AUDIT,
    RAW_GAMELOGS,
    RAW_PLAYS,
    STANDINGS,
    Warehouse,
)
from hooplake.streaming import box_scores, landing, totals
from hooplake.streaming import plays as play_streams

Args = argparse.Namespace
Job = Callable[[Warehouse, Feeds, Args], DataFrame | None]

# Audits that run directly on the source feeds, before ingestion.
FEED_AUDITS = {
    audit.__name__: audit
    for audit in (
        audits.check_season_ids,
        audits.validate_gamelogs,
        audits.validate_plays,
        audits.verify_game_sides,
        audits.season_code_coverage,
        audits.play_corrections,
        audits.rows_behind_high_water,
        audits.audit_game_files,
        sources.crawl_csv_schema,
    )
}


class _Commands:
    """Registers subcommands with the shared warehouse options and, where needed, the feeds directory option."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self,
        name: str,
        summary: str,
        job: Job,
        feeds: bool = True,
        **date_options: date | None,
    ):
        """Register a subcommand and return its parser.

        Each entry in `date_options` defines a yyyy-mm-dd option and its default. A default of None makes it required.
        """
        command = self._parsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job, feeds=None)
        command.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        command.add_argument(
            "--name", default="hooplake", help="the prefix of its catalog namespaces"
        )
        command.add_argument(
            "--show", type=int, default=50, help="how many rows of the result to print"
        )
        if feeds:
            command.add_argument(
                "--feeds", required=True, help="the folder of delivered tables"
            )
        for option, default in date_options.items():
            flag = "--" + option.replace("_", "-")
            command.add_argument(
                flag, type=date.fromisoformat, default=default, required=default is None
            )
        return command


def _add_load_commands(commands: _Commands, today: date) -> None:
    commands.add(
        "load-gamelogs",
        "Land the box scores of the day before the run date.",
        lambda warehouse, feeds, args: gamelogs.load_yesterday(
            warehouse, feeds.gamelogs, args.run_date
        ),
        run_date=today,
    )
    commands.add(
        "load-plays",
        "Land the play-by-play of the day before the run date.",
        lambda warehouse, feeds, args: plays.load_yesterday(
            warehouse, feeds.gamelogs, feeds.plays, args.run_date
        ),
        run_date=today,
    )
    commands.add(
        "load-week",
        "Land seven days of play-by-play.",
        lambda warehouse, feeds, args: plays.load_week(
            warehouse, feeds.gamelogs, feeds.plays, args.start
        ),
        start=None,
    )
    catch_up_command = commands.add(
        "catch-up",
        "Do all outstanding daily box score runs.",
        lambda warehouse, feeds, args: gamelogs.catch_up(
            warehouse, feeds.gamelogs, args.first_run, args.last_run, args.batch_days
        ),
        first_run=gamelogs.FIRST_RUN_DATE,
        last_run=today,
    )
    backfill_command = commands.add(
        "backfill",
        "Land the outstanding play-by-play of a range of game dates.",
        lambda warehouse, feeds, args: plays.backfill(
            warehouse,
            feeds.gamelogs,
            feeds.plays,
            args.first,
            args.last,
            args.batch_days,
        ),
        first=plays.FIRST_WEEKLY_RUN,
        last=None,
    )
    for command in (catch_up_command, backfill_command):
        command.add_argument(
            "--batch-days", type=int, help="commit after this many days instead of once"
        )
    commands.add(
        "resume",
        "Land the play-by-play from where the lake ends through yesterday.",
        lambda warehouse, feeds, args: plays.resume(
            warehouse, feeds.gamelogs, feeds.plays, args.today
        ),
        today=today,
    )


def _add_maintenance_commands(commands: _Commands) -> None:
    commands.add(
        "reload-days",
        "Replace refetched days in the box score lake.",
        lambda warehouse, feeds, _: gamelogs.reload_days(
            warehouse, feeds.gamelog_refetches
        ),
    )
    commands.add(
        "reload-games",
        "Replace refetched games in the play-by-play lake.",
        lambda warehouse, feeds, _: plays.reload_games(
            warehouse, feeds.gamelogs, feeds.play_refetches
        ),
    )
    commands.add(
        "repair",
        "Move misfiled games in the play-by-play lake and land the missing ones.",
        lambda warehouse, feeds, _: repair_lake(warehouse, feeds.gamelogs, feeds.plays),
    )
    commands.add(
        "merge-refetches",
        "Upsert refetched box scores of any age into the staged table.",
        lambda warehouse, feeds, _: builds.merge_refetched_gamelogs(
            warehouse, feeds.gamelog_refetches
        ),
    )
    commands.add(
        "record-partitions",
        "Store the folders found in the lake listing.",
        lambda warehouse, feeds, _: upsert_partition_list(
            warehouse, feeds.lake_listing
        ),
    )
    commands.add(
        "compact",
        "Merge small files in the play-by-play lake.",
        lambda warehouse, *_: compaction.compact(warehouse),
        feeds=False,
    )
    commands.add(
        "discover",
        "Register lake folders that something else wrote.",
        _discover,
        feeds=False,
    )
    import_command = commands.add(
        "import", "Take over a lake with a file per day and game.", _import, feeds=False
    )
    import_command.add_argument(
        "lake", help="the folder that holds gamelogs/ and plays/"
    )


def _add_model_commands(commands: _Commands, today: date) -> None:
    build_command = commands.add(
        "build",
        "Land the feeds whole, build the models and check the season codes.",
        lambda warehouse, feeds, args: runs.build_all(
            warehouse, feeds, args.models, args.since
        ),
    )
    run_command = commands.add(
        "run",
        "Build the models from what has been landed.",
        lambda warehouse, _, args: runs.run_report(
            warehouse, runs.build_models(warehouse, args.models, args.since)
        ),
        feeds=False,
    )
    for command in (build_command, run_command):
        command.add_argument(
            "--models", nargs="+", choices=runs.MODELS, default=list(runs.MODELS)
        )
        refresh_group = command.add_mutually_exclusive_group()
        refresh_group.add_argument(
            "--since",
            type=date.fromisoformat,
            help="rebuild all game dates from this one on",
        )
        refresh_group.add_argument(
            "--full-refresh",
            dest="since",
            action="store_const",
            const=builds.FULL_REFRESH,
        )
    commands.add(
        "nightly",
        "Land yesterday's box scores, stage them, rebuild the standings and show what moved.",
        lambda warehouse, feeds, args: runs.refresh_standings(
            warehouse, feeds.gamelogs, args.run_date
        ),
        run_date=today,
    )
    commands.add(
        "nightly-plays",
        "Land yesterday's play-by-play, stage it and extend the possessions.",
        lambda warehouse, feeds, args: runs.refresh_possessions(
            warehouse, feeds.gamelogs, feeds.plays, args.run_date
        ),
        run_date=today,
    )


def _add_report_commands(commands: _Commands) -> None:
    standings_command = commands.add(
        "standings",
        "Show one season's standings.",
        lambda warehouse, _, args: season_overview(
            warehouse.read(STANDINGS), args.season, args.season_type
        ),
        feeds=False,
    )
    standings_command.add_argument("season", help="a label such as 2025-26")
    standings_command.add_argument("season_type", nargs="?", default=REGULAR_SEASON)
    commands.add(
        "game",
        "Show one game's staged play-by-play in event order.",
        lambda warehouse, _, args: lookup.game_plays(warehouse, args.game_id),
        feeds=False,
    ).add_argument("game_id")
    commands.add(
        "inspect",
        "Show the fill and the high-water mark of every model's columns.",
        lambda warehouse, *_: inspect_models(
            Warehouse.open(warehouse.spark, warehouse.root, warehouse.name)
        ),
        feeds=False,
    )
    commands.add(
        "report",
        "Store a report over the built models as a gold table.",
        lambda warehouse, _, args: reports.publish_report(warehouse, args.report),
        feeds=False,
    ).add_argument("report", choices=reports.REPORTS)
    commands.add(
        "train",
        "Train and save a model, store its held-out predictions and show their errors.",
        lambda warehouse, _, args: reports.train_forecast(
            warehouse, args.model, args.held_out_from
        ).report,
        feeds=False,
        held_out_from=HOLDOUT_START_DATE,
    ).add_argument("model", choices=reports.FORECASTS)
    commands.add(
        "audit",
        "Store an audit of the delivered feeds as an audit table.",
        lambda warehouse, feeds, args: warehouse.save(
            AUDIT, args.audit, FEED_AUDITS[args.audit](feeds.spark, feeds.folder)
        ),
    ).add_argument("audit", choices=FEED_AUDITS)


def _add_stream_commands(commands: _Commands) -> None:
    def add(
        name: str,
        summary: str,
        update_fn: Callable[..., DataFrame],
        dated: bool = False,
    ) -> None:
        def job(warehouse: Warehouse, feeds: Feeds, args: Args) -> DataFrame:
            return (
                update_fn(warehouse, args.inbox, feeds.gamelogs)
                if dated
                else update_fn(warehouse, args.inbox)
            )

        commands.add(name, summary, job, feeds=dated).add_argument(
            "inbox", help="where the files arrive"
        )

    add(
        "stream-plays",
        "Stage newly arrived events.",
        play_streams.update_staged_plays,
        dated=True,
    )
    add(
        "stream-possessions",
        "Recount possessions.",
        play_streams.update_possession_counts,
        dated=True,
    )
    add(
        "stream-scoreboard",
        "Update each game's score and clock.",
        play_streams.update_scoreboard,
    )
    add("stream-standings", "Update the live standings.", box_scores.update_standings)
    add(
        "stream-corrections",
        "Upsert refetched box scores.",
        box_scores.update_current_gamelogs,
        dated=True,
    )
    add(
        "stream-payments",
        "Update the totals per payment method.",
        totals.update_payment_totals,
    )
    add(
        "stream-arrivals",
        "Update the lake's arrivals per load day.",
        totals.update_landing_monitor,
    )
    landing_command = commands.add(
        "stream-landing",
        "Land newly arrived events whose game is known, and hold back the others.",
        lambda warehouse, _, args: landing.land_new_plays(
            warehouse, args.gamelog_inbox, args.play_inbox
        ),
        feeds=False,
    )
    landing_command.add_argument("gamelog_inbox")
    landing_command.add_argument("play_inbox")


def _discover(warehouse: Warehouse, *_: object) -> None:
    for raw_table in (RAW_GAMELOGS, RAW_PLAYS):
        warehouse.table(raw_table).discover()
    GameFolders(warehouse).discover()


def _import(warehouse: Warehouse, _: Feeds, args: Args) -> None:
    gamelogs.import_day_files(warehouse, f"{args.lake}/gamelogs")
    plays.import_game_files(warehouse, args.lake)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, run the selected job and print the first rows of its result, if any."""
    parser = argparse.ArgumentParser(
        prog="hooplake", description="Basketball data warehouse on Spark."
    )
    commands = _Commands(parser)
    today = datetime.now(UTC).date()
    _add_load_commands(commands, today)
    _add_maintenance_commands(commands)
    _add_model_commands(commands, today)
    _add_report_commands(commands)
    _add_stream_commands(commands)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hooplake").setLevel(logging.INFO)
    spark = build_session()
    result_df = args.job(
        Warehouse(spark, args.warehouse, args.name), Feeds(spark, args.feeds), args
    )
    if result_df is not None and args.show:
        result_df.show(args.show, truncate=False)
