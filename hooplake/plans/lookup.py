"""Look up a single game's play-by-play in the staged table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.ingest.game_folders import GAME_PARTITIONS_TABLE
from hooplake.operators.ranking import with_position
from hooplake.schemas import EVENT_ORDER
from hooplake.sources.warehouse import STAGED_PLAYS, Warehouse


def game_plays(warehouse: Warehouse, game_id: str) -> DataFrame:
    """Return a game's staged events in order, numbered by `position`, or no rows for an unknown ID. Read-only.

    The game partition index limits the seasons and dates read, and the ID filter is pushed down to both scans.
    """
    plays = warehouse.read(STAGED_PLAYS).filter(F.col("game_id") == game_id)
    if (
        partitions := warehouse.read(GAME_PARTITIONS_TABLE)
        .filter(F.col("gameid") == game_id)
        .distinct()
        .collect()
    ):
        seasons = [row.season for row in partitions]
        dates = [row.game_date for row in partitions]
        plays = plays.filter(
            F.col("season_id").isin(seasons) & F.col("game_date").isin(dates)
        )
    return with_position(plays, EVENT_ORDER)
