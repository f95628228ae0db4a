"""Game-level and team-level results built by pairing each game's two staged box scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.matchups import is_listed_at_home
from hooplake.functions.measures import indicator
from hooplake.schemas import SEASON

_SEASON_DATE_COLUMNS = (*SEASON, "game_date")


def pair_home_away(box_scores: DataFrame, *stat_cols: str | Column) -> DataFrame:
    """Return one row per game with `home` and `away` structs containing team id, points and `stat_cols`.

    A valid game has exactly two rows, with matching date and season type and non-null points. If both or neither
    are listed at home, the venue is neutral and the lower team id is treated as home. Rows are paired with
    min/max aggregates, so a heavily skewed game id costs no more than any other.
    """
    team_stats = F.struct(
        "team_id",
        "pts",
        is_listed_at_home(F.col("matchup")).alias("hosts"),
        *_SEASON_DATE_COLUMNS,
        *stat_cols,
    )
    games = box_scores.groupBy("game_id").agg(
        F.count("*").alias("teams"),
        F.min(team_stats).alias("lower"),
        F.max(team_stats).alias("higher"),
    )
    lower, higher = F.col("lower"), F.col("higher")
    is_consistent = (lower.game_date == higher.game_date) & (
        lower.season_type == higher.season_type
    )
    valid_games = games.filter(
        (F.col("teams") == 2)
        & is_consistent
        & lower.pts.isNotNull()
        & higher.pts.isNotNull()
    )
    higher_is_home = higher.hosts & ~lower.hosts
    return valid_games.select(
        "game_id",
        *(lower[name].alias(name) for name in _SEASON_DATE_COLUMNS),
        F.when(higher_is_home, higher).otherwise(lower).alias("home"),
        F.when(higher_is_home, lower).otherwise(higher).alias("away"),
        indicator(lower.hosts == higher.hosts).alias("is_neutral"),
    )


def build_game_results(box_scores: DataFrame) -> DataFrame:
    """Return each game's teams, points and winner. The winner is determined by points, regardless of `wl`."""
    home, away = F.col("home"), F.col("away")
    winner = F.when(home.pts > away.pts, home.team_id).when(
        home.pts < away.pts, away.team_id
    )
    return pair_home_away(box_scores).select(
        "game_id",
        *_SEASON_DATE_COLUMNS,
        home.team_id.alias("home_team_id"),
        away.team_id.alias("away_team_id"),
        home.pts.alias("home_pts"),
        away.pts.alias("away_pts"),
        winner.alias("winner_team_id"),
        "is_neutral",
    )


def team_games(box_scores: DataFrame, *stat_cols: str | Column) -> DataFrame:
    """Return one row per valid game and team with `opponent_id`, `venue`, `margin`, and `own` and `opponent` structs."""
    perspectives = F.array(
        _team_perspective("home", "away"), _team_perspective("away", "home")
    )
    games = pair_home_away(box_scores, *stat_cols).select(
        "game_id", *_SEASON_DATE_COLUMNS, F.inline(perspectives)
    )
    team, opponent = F.col("own"), F.col("opponent")
    return games.withColumns(
        {
            "team_id": team.team_id,
            "opponent_id": opponent.team_id,
            "margin": team.pts - opponent.pts,
        }
    )


def _team_perspective(team_side: str, opponent_side: str) -> Column:
    venue = F.when(F.col("is_neutral") == 1, "neutral").otherwise(team_side)
    return F.struct(
        F.col(team_side).alias("own"),
        F.col(opponent_side).alias("opponent"),
        venue.alias("venue"),
    )
