"""Explicit schemas for the feeds and the stored models, as ordered mappings from column name to SQL type.

Schema inference is avoided because it would strip leading zeros from game ids and read scores as numbers.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]


def columns(schema_ddl: str) -> dict[str, str]:
    """Parse a DDL string such as `"a bigint, b string"` into `{"a": "bigint", "b": "string"}`."""
    return dict(field.split() for field in schema_ddl.split(","))


def ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


BOX_KEY = ("game_id", "team_id")
FEED_EVENT_ORDER = ("actionnumber", "actionid")
FEED_EVENT_KEY = ("gameid", *FEED_EVENT_ORDER)
EVENT_ORDER = ("action_number", "action_id")
EVENT_KEY = ("game_id", *EVENT_ORDER)

LAKE_PARTITION_COLUMNS = ("season", "season_type", "game_date")
SEASON = ("season_id", "season_type")

FETCH_TIME = columns("fetched_at timestamp_ntz")

GAMELOG_FEED = columns(
    """season_id bigint, team_id bigint, team_abbreviation string, team_name string, game_id string,
    game_date string, matchup string, wl string, min bigint, pts bigint, fgm bigint, fga bigint,
    fg_pct double, fg3m bigint, fg3a bigint, fg3_pct double, ftm bigint, fta bigint, ft_pct double,
    oreb bigint, dreb bigint, reb bigint, ast bigint, stl bigint, blk bigint, tov bigint, pf bigint,
    plus_minus double"""
)

PLAY_FEED = columns(
    """gameid string, actionnumber bigint, clock string, period bigint, teamid bigint, teamtricode string,
    personid bigint, playername string, playernamei string, xlegacy bigint, ylegacy bigint,
    shotdistance bigint, shotresult string, isfieldgoal bigint, scorehome string, scoreaway string,
    location string, description string, actiontype string, subtype string, shotvalue bigint,
    actionid bigint"""
)

GAMELOG_FILES = columns("file_path string, modified_at timestamp_ntz, csv_text string")

LAKE_OBJECTS = columns(
    "object_key string, size_bytes bigint, modified_at timestamp_ntz"
)

PAYMENTS = columns(
    "user_id string, transaction_id string, payment_method string, payment_amount int"
)

RAW_GAMELOGS = GAMELOG_FEED | columns("season string, season_type string")

RAW_PLAYS = PLAY_FEED | columns("season string, season_type string, game_date string")

STAGED_GAMELOGS = columns(
    """team_id bigint, orig_season_id bigint, game_id string, team_abbreviation string, team_name string,
    matchup string, wl string, min bigint, pts bigint, fgm bigint, fga bigint, fg_pct double, fg3m bigint,
    fg3a bigint, ftm bigint, fta bigint, ft_pct double, oreb bigint, dreb bigint, reb bigint, ast bigint,
    stl bigint, blk bigint, tov bigint, pf bigint, plus_minus double, season_id string, season_type string,
    game_date date"""
)

STAGED_PLAYS = columns(
    """game_id string, game_date string, action_number bigint, minutes_left int, seconds_left int,
    miliseconds_left int, quarter bigint, team_id bigint, team_tricode string, player_id bigint,
    player_name_shortened string, xlegacy bigint, ylegacy bigint, shot_distance bigint, shot_result string,
    is_fg bigint, score_home string, score_away string, location string, description string,
    action_type string, subtype string, shot_value bigint, action_id bigint, season_id string,
    season_type string"""
)

POSSESSION_FLAGS = columns(
    """game_id string, action_number bigint, home_team_id bigint, away_team_id bigint, team_id bigint,
    team_tricode string, location string, action_type string, description string, is_home_team int,
    is_clutch int, is_possession_end int"""
)

STORED_POSSESSION_FLAGS = POSSESSION_FLAGS | columns(
    "action_id bigint, season_id string, season_type string, game_date string"
)

STANDINGS = columns(
    """rnk bigint, team_name string, team_abbreviation string, season_id string, season_type string,
    wl_record string"""
)
