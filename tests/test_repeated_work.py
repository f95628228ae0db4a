"""Check that jobs avoid redundant reads and recomputation."""

from hooplake.ingest.games import plan_files
from tests.rows import values
from tests.usage import count_executed_stages, usage

MON, TUE = "2025-01-06", "2025-01-07"


def test_plan_files_runs_a_single_aggregation(spark):
    games = spark.createDataFrame(
        [(MON, 3), (TUE, 1), (TUE, 2), (None, 3)], "game_date string, events bigint"
    )
    with usage(spark) as metrics:
        plan = plan_files(games)
    assert values(plan.dates, "*") == [(None, 1, 0), (MON, 1, 0), (TUE, 1, 0)]
    assert plan_files(games.limit(0)).dates.isEmpty()
    assert count_executed_stages(metrics) == 2
