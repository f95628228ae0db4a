"""Reports over a built warehouse. Each reads the stored models and is written to a gold table of the same name."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from hooplake.analytics import (
    form,
    lineups,
    players,
    possessions,
    results,
    scoring,
    seasons,
    shots,
)
from hooplake.learning import elo, forecasts, networks, ratings, shooters
from hooplake.learning.backtest import Backtest
from hooplake.operators.sequences import Sequences
from hooplake.plans.staging import (
    sequence_by_game,
    with_points,
    with_staged_play_columns,
)
from hooplake.quality import reconciliation, vocabulary
from hooplake.sources.warehouse import (
    GOLD,
    RAW_PLAYS,
    STAGED_GAMELOGS,
    STAGED_PLAYS,
    Warehouse,
)


class StoredModels:
    """Warehouse tables prepared as report inputs."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.box_scores = warehouse.read(STAGED_GAMELOGS)
        self.results = results.build_game_results(self.box_scores)
        self.raw_plays = warehouse.read(RAW_PLAYS)
        self.plays = with_points(warehouse.read(STAGED_PLAYS))

    def games(self) -> Sequences:
        """Return the staged plays as one ordered sequence per game."""
        return sequence_by_game(self.plays)


REPORTS: dict[str, Callable[[StoredModels], DataFrame]] = {
    "game_results": lambda models: models.results,
    "team_season_metrics": lambda models: seasons.compute_team_metrics(
        models.box_scores
    ),
    "league_season_kpis": lambda models: seasons.summarize_league(
        seasons.compute_team_metrics(models.box_scores)
    ),
    "standings_by_date": lambda models: seasons.compute_daily_standings(
        models.box_scores
    ),
    "head_to_head": lambda models: seasons.compute_head_to_head_records(
        models.box_scores
    ),
    "team_streaks": lambda models: form.compute_streaks(models.box_scores),
    "team_name_history": lambda models: form.build_team_name_history(models.box_scores),
    "team_rolling_form": lambda models: form.compute_rolling_form(models.box_scores),
    "venue_rest_splits": lambda models: form.compute_venue_rest_splits(
        models.box_scores
    ),
    "game_flow": lambda models: scoring.summarize_leads(models.raw_plays),
    "scoring_runs": lambda models: scoring.find_scoring_runs(models.raw_plays),
    "period_line_scores": lambda models: scoring.build_line_scores(models.raw_plays),
    "possession_log": lambda models: possessions.build_possessions(models.games()),
    "possession_origin_scoring": lambda models: possessions.compute_scoring_by_origin(
        possessions.build_possessions(models.games())
    ),
    "team_possession_ratings": lambda models: possessions.compute_efficiency_ratings(
        models.games()
    ),
    "lineup_stints": lambda models: lineups.build_lineup_stints(models.games()),
    "player_game_box": lambda models: players.build_player_box_scores(models.plays),
    "season_leaders": lambda models: players.rank_stat_leaders(
        players.build_player_box_scores(models.plays)
    ),
    "clutch_scoring": lambda models: players.compute_clutch_totals(models.plays),
    "player_season_shooting": lambda models: players.compute_season_shooting(
        models.plays
    ),
    "approx_distinct_players": lambda models: players.count_players(
        models.warehouse, models.plays
    ),
    "shot_chart_grid": lambda models: shots.build_shot_chart(models.plays),
    "approx_shot_distance_quantiles": lambda models: shots.estimate_distance_quantiles(
        models.plays
    ),
    "assist_pairs": lambda models: shots.count_assists(models.raw_plays),
    "action_type_catalog": lambda models: vocabulary.action_types(
        with_staged_play_columns(models.raw_plays)
    ),
    "frequent_action_sequences": lambda models: vocabulary.frequent_sequences(
        models.games()
    ),
    "reconcile_box_scores": lambda models: reconciliation.compare_totals(
        models.box_scores, models.plays
    ),
    "reconcile_possessions": lambda models: reconciliation.compare_possessions(
        models.box_scores, models.games()
    ),
    "team_adjusted_ratings": lambda models: ratings.compute_opponent_adjusted_ratings(
        models.results
    ),
    "team_elo_ratings": lambda models: elo.compute_elo_history(
        results.team_games(models.box_scores)
    ),
    "adjusted_plus_minus": lambda models: ratings.estimate_player_impact(
        lineups.build_lineup_stints(models.games())
    ),
    "assist_network_rank": lambda models: networks.compute_playmaker_scores(
        shots.count_assists(models.raw_plays)
    ),
    "possession_state_values": lambda models: networks.compute_state_values(
        models.games()
    ),
    "similar_shooters": lambda models: shooters.find_similar_players(
        shooters.build_shot_profiles(models.raw_plays)
    ),
    "shooter_archetypes": lambda models: shooters.find_archetypes(
        models.warehouse, models.raw_plays
    ),
}

FORECASTS: dict[str, Callable[[StoredModels, date], Backtest]] = {
    "shot_make_model": lambda models, cutoff: forecasts.backtest_shot_quality(
        models.warehouse, models.plays, cutoff
    ),
    "win_probability_model": lambda models, cutoff: forecasts.backtest_win_probability(
        models.warehouse, models.games(), models.results, cutoff
    ),
    "game_winner_forecast": lambda models, cutoff: forecasts.backtest_pregame_forecast(
        models.warehouse, models.results, cutoff
    ),
}


def publish_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute one of `REPORTS` from the stored models, overwrite its gold table, and read it back."""
    return warehouse.save(GOLD, name, REPORTS[name](StoredModels(warehouse)))


def train_forecast(warehouse: Warehouse, name: str, holdout_start: date) -> Backtest:
    """Train one of `FORECASTS` on the stored games before `holdout_start` and evaluate it on the rest."""
    return FORECASTS[name](StoredModels(warehouse), holdout_start)
