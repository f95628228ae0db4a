"""Test the standings of a synthetic season against rankings calculated by hand."""

from datetime import date

import pytest

from hooplake.plans.runs import refresh_standings
from hooplake.plans.staging import stage_gamelog_feed
from hooplake.plans.standings import season_overview, season_standings
from hooplake.quality.checks import check_season_codes
from tests.rows import make_feed_df, make_game, values

SEASON_GAMELOGS = [
    *make_game("preseason", "2024-10-05", 3, 1, code=12024),
    *make_game("a", "2024-10-22", 1, 2),
    *make_game("b", "2024-10-23", 2, 3),
    *make_game("landed but not staged", "2024-12-17", 3, 1, code=62024),
    *make_game("c", "2025-01-05", 1, 3),
    *make_game("c", "2025-01-05", 1, 3),
    *make_game("d", "2025-01-06", 2, 3),
    *make_game("unfinished", "2025-01-07", 1, 2, wl=None),
    *make_game("play-in", "2025-04-15", 2, 3, code=52024),
    *make_game("playoff", "2025-04-20", 1, 2, code=42024),
]


@pytest.fixture(scope="module")
def standings(spark):
    return season_standings(
        stage_gamelog_feed(make_feed_df(spark, "gamelog_feed", SEASON_GAMELOGS))
    )


@pytest.mark.parametrize(
    ("season_type", "records"),
    [("regular_season", ["2-0", "2-1", "0-3"]), ("post_season", ["1-0", "1-1", "0-1"])],
)
def test_ranks_by_wins_only(standings, season_type, records):
    overview = season_overview(standings, "2024-25", season_type).select(
        "position", "rnk", "team_name", "wl_record"
    )
    assert overview.collect() == list(
        zip([1, 2, 3], [1, 1, 2], ["Team 1", "Team 2", "Team 3"], records)
    )


def test_season_overview_prevents_sql_injection(standings):
    assert season_overview(
        standings, "2024-25' OR '1' = '1", "regular_season"
    ).isEmpty()


def test_nightly_refresh_reports_rank_and_record_changes(spark, warehouse):
    gamelogs = make_feed_df(spark, "gamelog_feed", SEASON_GAMELOGS)
    refresh_standings(warehouse, gamelogs, date(2024, 10, 23))
    changes = refresh_standings(warehouse, gamelogs, date(2024, 10, 24))
    assert values(
        changes, "team_name", "prev_rnk", "rnk", "prev_wl_record", "wl_record"
    ) == [
        ("Team 1", 1, 1, "1-0", "1-0"),
        ("Team 2", 2, 1, "0-1", "1-1"),
        ("Team 3", None, 2, None, "0-1"),
    ]


def test_season_code_check_warns_on_all_invalid_rows_for_any_column_name(spark, caplog):
    codes = spark.createDataFrame(
        [(code,) for code in ("22024", "92024", "92024", None, "")], "`a.code` string"
    )
    result = check_season_codes(codes, "a.code")
    assert (result.status, result.failures) == ("warn", 3)
    assert sorted(result.failing_rows.collect()) == [("",), ("92024",), ("92024",)]
    assert "3 rows" in caplog.text
    assert check_season_codes(codes.limit(1), "a.code").status == "pass"
