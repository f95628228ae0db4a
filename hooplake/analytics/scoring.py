"""In-game scoring reports. The input is the raw play-by-play feed, which may contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.events import HOME, VISITOR, points, running_score
from hooplake.functions.measures import sum_if
from hooplake.ingest.games import group_feed_by_game
from hooplake.schemas import FEED_EVENT_KEY, FEED_EVENT_ORDER

MIN_RUN_POINTS = 8
QUARTERS = 4


def summarize_leads(plays: DataFrame) -> DataFrame:
    """Return each game's final score, lead changes, ties, largest leads and the winner's largest deficit."""
    score = running_score(F.col("scorehome"), F.col("scoreaway"))
    score_events = (
        plays.filter(F.col("scorehome") != "")
        .select(*FEED_EVENT_KEY, score.alias("score"))
        .dropna()
    )
    home_lead = F.col("score.home") - F.col("score.away")
    is_home_leading = F.when(home_lead != 0, home_lead > 0)
    events = (
        group_feed_by_game(score_events, plays)
        .with_previous(last_lead=home_lead, last_leader=is_home_leading)
        .rows()
    )
    final_score = F.max(F.struct(*FEED_EVENT_ORDER, "score"))["score"]
    games = events.groupBy("gameid").agg(
        final_score["home"].alias("final_home"),
        final_score["away"].alias("final_away"),
        F.count_if(is_home_leading != F.col("last_leader")).alias("lead_changes"),
        F.count_if((home_lead == 0) & (F.col("last_lead") != 0)).alias("times_tied"),
        F.greatest(F.max(home_lead), F.lit(0)).alias("max_home_lead"),
        F.greatest(F.max(-home_lead), F.lit(0)).alias("max_away_lead"),
    )
    margin = F.col("final_home") - F.col("final_away")
    comeback = F.when(margin > 0, F.col("max_away_lead")).when(
        margin < 0, F.col("max_home_lead")
    )
    return games.withColumn("comeback", comeback)


def find_scoring_runs(plays: DataFrame, min_points: int = MIN_RUN_POINTS) -> DataFrame:
    """Find all runs in which one side scored at least `min_points` unanswered points."""
    scoring_plays = _get_points_by_side(plays).filter(F.col("points") > 0)
    numbered_plays = group_feed_by_game(scoring_plays, plays).with_run_numbers(
        "stretch", "location"
    )

    def get_qualifying_runs(df: DataFrame) -> DataFrame:
        run_totals = df.groupBy("gameid", "stretch", "location").agg(
            F.sum("points").alias("points"),
            F.count("*").alias("scores"),
            F.min("actionnumber").alias("start_actionnumber"),
            F.min_by("period", F.struct(*FEED_EVENT_ORDER)).alias("start_period"),
            F.max("actionnumber").alias("end_actionnumber"),
        )
        return run_totals.filter(F.col("points") >= min_points)

    runs = (
        numbered_plays.transform(get_qualifying_runs)
        .ordered_by("stretch")
        .with_running_sums(run_no=F.lit(1))
        .rows()
    )
    boundary_cols = ("start_actionnumber", "start_period", "end_actionnumber")
    return runs.select(
        "gameid", "run_no", "location", "points", "scores", *boundary_cols
    )


def build_line_scores(plays: DataFrame) -> DataFrame:
    """Sum each side's points per quarter, in overtime, and for events with a null or invalid period."""
    period = F.col("period")
    event_points = F.col("points")
    by_side = (
        group_feed_by_game(_get_points_by_side(plays), plays)
        .rows()
        .groupBy("gameid", "location")
    )
    return by_side.agg(
        *(
            sum_if(period == quarter, event_points).alias(f"q{quarter}")
            for quarter in range(1, QUARTERS + 1)
        ),
        sum_if(period > QUARTERS, event_points).alias("overtime"),
        sum_if(period.isNull() | (period < 1), event_points).alias("unplaced"),
        F.sum(event_points).alias("total"),
    )


def _get_points_by_side(plays: DataFrame) -> DataFrame:
    event_points = points(
        F.col("actiontype"), F.col("shotvalue"), F.col("description")
    ).alias("points")
    team_events = plays.filter(F.col("location").isin(HOME, VISITOR))
    return team_events.select(*FEED_EVENT_KEY, "location", "period", event_points)
