"""Test that the forecasts beat their baselines on held-out games without target leakage."""

from datetime import date

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from hooplake.analytics.queries import game_results
from hooplake.learning import forecasts, queries
from hooplake.plans.queries import staged_games
from hooplake.schemas import EVENT_KEY
from hooplake.statements import load_statement
from tests.compare import assert_matches_sql, assert_same_rows

HELD_OUT_SHOTS = f"""
    SELECT game_id, action_number, action_id, CAST(action_type = 'Made Shot' AS INTEGER) AS made
    FROM ({load_statement("plays_with_points")}) WHERE is_shot AND season_id >= '2025-26'"""

HELD_OUT_MOMENTS = f"""
    SELECT game_id, action_number, action_id, home - away AS home_lead,
        CAST(winner_team_id = home_team_id AS INTEGER) AS home_won
    FROM ({load_statement("stg_plays")}) p
    JOIN ({load_statement("game_results")}) USING (game_id)
    JOIN ({load_statement("scored_events")}) ON gameid = game_id AND actionnumber = action_number AND actionid = action_id
    WHERE is_neutral = 0 AND winner_team_id IS NOT NULL AND quarter + minutes_left IS NOT NULL
        AND p.season_id >= '2025-26'"""

HELD_OUT_GAMES = f"""
    SELECT game_id, game_date, home_team_id, away_team_id, CAST(winner_team_id = home_team_id AS INTEGER) AS home_won
    FROM ({load_statement("game_results")}) WHERE winner_team_id IS NOT NULL AND season_id >= '2025-26'"""


@pytest.mark.parametrize(
    ("query", "held_out"),
    [
        (queries.shot_make_model, HELD_OUT_SHOTS),
        (queries.win_probability_model, HELD_OUT_MOMENTS),
        (queries.game_winner_forecast, HELD_OUT_GAMES),
    ],
    ids=["shots", "moments", "games"],
)
def test_every_held_out_row_gets_a_probability(spark, rough_feeds, query, held_out):
    predictions_df = query(spark, rough_feeds)
    assert_matches_sql(
        predictions_df.select(*predictions_df.columns[:-1]), held_out, rough_feeds
    )
    assert all(0 < row[-1] < 1 for row in predictions_df.collect())


def test_shot_model_beats_baseline_without_target_leakage(
    spark, warehouse, medium_feeds
):
    plays_df = staged_games(spark, medium_feeds).rows()
    result = forecasts.backtest_shot_quality(warehouse, plays_df)
    metrics = result.report.first()
    original_predictions = result.predictions.select(*EVENT_KEY, "p_make").collect()
    assert metrics.log_loss < 0.98 * metrics.baseline_log_loss
    assert LogisticRegressionModel.load(result.model_path).numFeatures > 0

    is_held_out_miss = (F.col("season_id") == "2025-26") & (
        F.col("action_type") == "Missed Shot"
    )
    relabeled_df = plays_df.withColumn(
        "action_type",
        F.when(is_held_out_miss, "Made Shot").otherwise(F.col("action_type")),
    )
    relabeled_predictions_df = forecasts.backtest_shot_quality(
        warehouse, relabeled_df
    ).predictions
    assert_same_rows(
        relabeled_predictions_df.select(*EVENT_KEY, "p_make").collect(),
        original_predictions,
    )


def test_win_probability_increases_with_lead(spark, warehouse, medium_feeds):
    result = forecasts.backtest_win_probability(
        warehouse, staged_games(spark, medium_feeds), game_results(spark, medium_feeds)
    )
    predictions_pdf = result.predictions.toPandas()
    mse = ((predictions_pdf["p_home_win"] - predictions_pdf["home_won"]) ** 2).mean()
    assert mse <= 0.21
    assert result.report.first().squared_error == pytest.approx(mse)
    by_lead = predictions_pdf.groupby(
        pd.cut(predictions_pdf["home_lead"], [-99, -10, 0, 10, 99]), observed=True
    )["p_home_win"]
    assert by_lead.mean().is_monotonic_increasing


def test_pregame_forecast_beats_baseline_without_lookahead(
    spark, warehouse, medium_feeds
):
    games_df = game_results(spark, medium_feeds)
    cutoff_date = date(2025, 12, 25)

    def collect_through_cutoff(predictions_df):
        return (
            predictions_df.where(F.col("game_date") <= cutoff_date)
            .select("game_id", "p_home_win")
            .collect()
        )

    result = forecasts.backtest_pregame_forecast(warehouse, games_df)
    metrics = result.report.first()
    original_predictions = collect_through_cutoff(result.predictions)
    assert metrics.squared_error < 0.97 * metrics.baseline_squared_error

    perturbed_df = games_df.withColumn(
        "home_pts",
        F.when(F.col("game_date") >= cutoff_date, 500).otherwise(F.col("home_pts")),
    )
    assert_same_rows(
        collect_through_cutoff(
            forecasts.backtest_pregame_forecast(warehouse, perturbed_df).predictions
        ),
        original_predictions,
    )


def test_probability_defaults_to_half_without_training_data(
    spark, warehouse, rough_feeds
):
    result = forecasts.backtest_pregame_forecast(
        warehouse, game_results(spark, rough_feeds), held_out_from=date(1900, 1, 1)
    )
    assert {row.p_home_win for row in result.predictions.collect()} == {0.5}
