"""Compare every query that has a SQL equivalent against its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from hooplake.analytics import queries as analytics
from hooplake.ingest import queries as loads
from hooplake.ingest import steps as load_steps
from hooplake.plans import queries as models
from hooplake.plans import steps as model_steps
from hooplake.quality import queries as quality
from hooplake.session import scoped_settings
from hooplake.sources import queries as sources
from hooplake.statements import has_statement, load_statement
from tests.compare import assert_matches_sql
from tests.rough_feeds import LOW_ROW_LIMITS

# Steps whose reference SQL statement has a different name.
STATEMENT_NAME_OVERRIDES = {
    "join_games_to_plays": "landed_plays",
    "sink_plays_parquet": "landed_plays",
    "scan_plays_parquet": "landed_plays",
    "sink_gamelogs_csv": "landed_gamelogs",
    "scan_gamelogs_csv": "landed_gamelogs",
    "materialize_view": "landed_seasons",
    "project_partition_column": "source_partition_view",
    "project_gamelogs": "stg_gamelogs",
    "scan_catalog_table": "stg_gamelogs",
    "incremental_overwrite": "stg_gamelogs",
    "project_plays": "stg_plays",
    "incremental_append": "stg_plays",
    "win_loss_counts": "team_records",
    "materialize_table": "team_records",
    "sort_by_rank": "get_season_overview",
    "sum_by_group": "payment_totals",
}

# One query per strategy for handling hot keys and large lookups.
SKEW_HANDLING_QUERIES = (
    loads.reload_game_plays,
    models.int_possessions,
    models.event_context,
    quality.validate_plays,
    quality.frequent_action_sequences,
    analytics.standings_by_date,
    analytics.team_streaks,
    analytics.team_name_history,
    analytics.team_rolling_form,
    analytics.game_flow,
    analytics.scoring_runs,
    analytics.possession_origin_scoring,
    analytics.team_possession_ratings,
    analytics.substitution_log,
)

EMPTY_FEED_QUERIES = (
    loads.game_index,
    loads.resume_plays_load,
    sources.last_ingested_date,
    models.build_warehouse,
    models.payment_summary,
    models.get_game_plays,
    quality.rows_behind_high_water,
    analytics.league_season_kpis,
    model_steps.default_high_water,
)


def get_statement_name(query):
    return STATEMENT_NAME_OVERRIDES.get(query.__name__, query.__name__)


def find_queries_with_sql(*modules):
    """Return the functions defined in the given modules that have a reference SQL statement."""
    return [
        query
        for module in modules
        for _, query in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(query) is module
        and has_statement(get_statement_name(query))
    ]


JOBS = find_queries_with_sql(loads, sources, models, quality, analytics)

# Scenario name -> (queries, feed fixture name, session settings).
SCENARIOS = {
    "realistic": (JOBS, "small_feeds", {}),
    "rough": (JOBS + find_queries_with_sql(load_steps, model_steps), "rough_feeds", {}),
    "hot_keys_split": (SKEW_HANDLING_QUERIES, "rough_feeds", LOW_ROW_LIMITS),
    "empty": (EMPTY_FEED_QUERIES, "empty_feeds", {}),
}
CASES = {
    f"{query.__name__}-{scenario}": (query, feed_fixture, settings)
    for scenario, (queries, feed_fixture, settings) in SCENARIOS.items()
    for query in queries
}


def compare(session, query, feed_dir, settings):
    with scoped_settings(session, settings):
        assert_matches_sql(
            query(session, feed_dir),
            load_statement(get_statement_name(query)),
            feed_dir,
        )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases four at a time in separate sessions, since small jobs mostly wait on Spark."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        query, feed_fixture, settings = CASES[case]
        futures[case] = pool.submit(
            compare,
            spark.newSession(),
            query,
            request.getfixturevalue(feed_fixture),
            settings,
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
