"""Builders for small feed tables. All teams, players and games in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hooplake import schemas

FEED_COLUMNS = {
    "gamelog_feed": schemas.GAMELOG_FEED,
    "play_feed": schemas.PLAY_FEED,
    "gamelog_refetch": schemas.GAMELOG_FEED | schemas.FETCH_TIME,
    "play_refetch": schemas.PLAY_FEED | schemas.FETCH_TIME,
    "gamelog_files": schemas.GAMELOG_FILES,
    "lake_objects": schemas.LAKE_OBJECTS,
    "payment_transactions": schemas.PAYMENTS,
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_box_score(
    game: str,
    team: int,
    day: str | None = "2025-01-10",
    code: int | None = 22024,
    **overrides,
) -> dict:
    """Build a box score row. Columns with no default or override are null."""
    team_names = {"team_name": f"Team {team}", "team_abbreviation": f"T{team}"}
    return {
        "game_id": game,
        "team_id": team,
        "game_date": day,
        "season_id": code,
        **team_names,
        **overrides,
    }


def make_game(
    game_id: str,
    day: str,
    winner: int = 1,
    loser: int = 2,
    code: int = 22024,
    **overrides,
) -> list[dict]:
    """Build both box score rows for a game that `winner` won at home."""
    return [
        make_box_score(
            game_id,
            winner,
            day,
            code,
            **{"wl": "W", "pts": 100, "matchup": "AAA vs. BBB", **overrides},
        ),
        make_box_score(
            game_id,
            loser,
            day,
            code,
            **{"wl": "L", "pts": 90, "matchup": "BBB @ AAA", **overrides},
        ),
    ]


def make_event(
    game_id: str,
    number: int,
    action: str | None = "Foul",
    side: str | None = "h",
    **overrides,
) -> dict:
    """Build a play-by-play row whose `actionnumber` and `actionid` both default to `number`."""
    base_fields = {
        "gameid": game_id,
        "actionnumber": number,
        "actionid": number,
        "period": 1,
        "clock": "PT10M00.00S",
    }
    return {
        **base_fields,
        "actiontype": action,
        "location": side,
        "teamtricode": "",
        **overrides,
    }


def events(game_id: str, count: int, **overrides) -> list[dict]:
    """Build a game's events, numbered 1 through `count`."""
    return [make_event(game_id, number, **overrides) for number in range(1, count + 1)]


def make_event_sequence(game_id: str, *steps: tuple) -> list[dict]:
    """Build a game's events, numbered from 1. Each step holds an action, a side and an optional dict of overrides."""
    return [
        make_event(game_id, number, action, side, **dict(*overrides))
        for number, (action, side, *overrides) in enumerate(steps, 1)
    ]


def with_fetch_time(rows: Iterable[dict], day: int) -> list[dict]:
    """Return copies of the rows with `fetched_at` set to the given day of May 2026."""
    return [{**row, "fetched_at": datetime(2026, 5, day)} for row in rows]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named feed table."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in FEED_COLUMNS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_feed_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the schema of the named feed table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.ddl(FEED_COLUMNS[table_name])
    )


def write_feeds(feeds_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every feed table as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in FEED_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            feeds_dir / f"{table_name}.parquet",
        )
    return str(feeds_dir)


def write_inbox_file(inbox_dir: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Add a Parquet file to a stream's input directory and return the directory path."""
    inbox_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet",
    )
    return str(inbox_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_data_file_mtimes(location: str) -> dict[str, int]:
    """Return the modification time of each data file under a local table location, keyed by relative path."""
    root = Path(location.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("part-*")
    }
