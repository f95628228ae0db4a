"""Report entry points that read directly from a feed directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.analytics import (
    form,
    lineups,
    players,
    possessions,
    results,
    scoring,
    seasons,
    shots,
    substitutions,
)
from hooplake.functions.events import is_credited, is_shot
from hooplake.plans.queries import staged_box_scores, staged_games
from hooplake.schemas import SEASON
from hooplake.sources.feeds import Feeds
from hooplake.sources.warehouse import SILVER, Warehouse


def game_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each game's home team, away team, points and winner."""
    return results.build_game_results(staged_box_scores(spark, feed_dir))


def team_season_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's record, scoring, pace, net rating and true shooting per season."""
    return seasons.compute_team_metrics(staged_box_scores(spark, feed_dir))


def league_season_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return league-wide team and game counts, scoring and net rating per season type, per season and overall."""
    return seasons.summarize_league(team_season_metrics(spark, feed_dir))


def standings_by_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return a snapshot of the standings after each game day."""
    return seasons.compute_daily_standings(staged_box_scores(spark, feed_dir))


def head_to_head(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's record against each opponent."""
    return seasons.compute_head_to_head_records(staged_box_scores(spark, feed_dir))


def team_streaks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's winning and losing streaks."""
    return form.compute_streaks(staged_box_scores(spark, feed_dir))


def team_name_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's names with their effective date ranges."""
    return form.build_team_name_history(staged_box_scores(spark, feed_dir))


def team_rolling_form(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's pre-game rolling stats over its previous ten games."""
    return form.compute_rolling_form(staged_box_scores(spark, feed_dir))


def venue_rest_splits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's results by venue and rest category."""
    return form.compute_venue_rest_splits(staged_box_scores(spark, feed_dir))


def game_flow(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Summarize each game's lead changes, ties and largest leads."""
    return scoring.summarize_leads(Feeds(spark, feed_dir).plays)


def scoring_runs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return all runs of eight or more unanswered points."""
    return scoring.find_scoring_runs(Feeds(spark, feed_dir).plays)


def period_line_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each game's points per side and period."""
    return scoring.build_line_scores(Feeds(spark, feed_dir).plays)


def possession_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the possession log table and return each possession with its team, outcome and points."""
    possessions_df = possessions.build_possessions(staged_games(spark, feed_dir))
    saved_df = Warehouse.scratch(spark).save(
        SILVER, "possession_log", possessions_df, SEASON
    )
    return saved_df.select(*possessions.POSSESSION_LOG_COLUMNS)


def possession_origin_scoring(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return team scoring efficiency after turnovers, misses and makes, along with second-chance scoring."""
    return possessions.compute_scoring_by_origin(
        possessions.build_possessions(staged_games(spark, feed_dir))
    )


def team_possession_ratings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's offensive and defensive ratings per 100 play-by-play possessions."""
    return possessions.compute_efficiency_ratings(staged_games(spark, feed_dir))


def substitution_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the outgoing and incoming player for each substitution."""
    return substitutions.resolve_substitutions(staged_games(spark, feed_dir))


def lineup_stints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each stint between substitutions with both lineups, duration, possessions and margin."""
    return lineups.build_lineup_stints(staged_games(spark, feed_dir))


def player_game_box(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return player box scores derived from play-by-play."""
    return players.build_player_box_scores(
        staged_games(spark, feed_dir, is_credited(F.col("player_id"))).rows()
    )


def season_leaders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each season's top ten players in points, rebounds, steals, blocks and made three-pointers."""
    return players.rank_stat_leaders(player_game_box(spark, feed_dir))


def clutch_scoring(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's scoring and efficiency in clutch time."""
    return players.compute_clutch_totals(
        staged_games(spark, feed_dir, players.is_clutch_attempt()).rows()
    )


def player_season_shooting(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's shooting percentages, excluding missed heaves where the heave rule applies."""
    return players.compute_season_shooting(
        staged_games(spark, feed_dir, is_shot(F.col("action_type"))).rows()
    )


def approx_distinct_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate distinct player counts from stored monthly HyperLogLog sketches."""
    plays = staged_games(spark, feed_dir, is_credited(F.col("player_id"))).rows()
    return players.count_players(Warehouse.scratch(spark), plays)


def shot_chart_grid(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's field goal percentage per court grid cell alongside the league average."""
    return shots.build_shot_chart(
        staged_games(spark, feed_dir, shots.is_team_shot()).rows()
    )


def approx_shot_distance_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate shot distance quantiles per team and season."""
    return shots.estimate_distance_quantiles(
        staged_games(spark, feed_dir, shots.is_team_shot()).rows()
    )


def assist_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count assists per passer and scorer, parsed from shot descriptions."""
    return shots.count_assists(Feeds(spark, feed_dir).plays)
