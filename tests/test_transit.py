"""Event serialization must round-trip without data loss."""

from pyspark.sql import functions as F

from hooplake.ingest.transit import serialize_events, deserialize_events
from hooplake.schemas import LAKE_PARTITION_COLUMNS
from tests.rows import make_event, make_feed_df, values


def test_serialization_round_trips_edge_case_values(spark):
    # Synthetic strings include the serialization format's control characters. One name is deliberately invalid UTF-8.
    descriptions = [
        None,
        "",
        " ",
        "0",
        "null",
        "\x1e",
        "\x1f",
        "a\x1fb\x1e",
        "\n",
        "\0",
        "\\",
        "🏀",
    ]
    team_ids = [None, 0, -(2**63), 2**63 - 1]
    rows = [
        make_event("01", i, description=text, teamid=team_ids[i % 4])
        for i, text in enumerate(descriptions)
    ]
    column_exprs = dict.fromkeys(LAKE_PARTITION_COLUMNS, F.lit("")) | {
        "playername": F.expr("if(actionid = 2, string(X'C328'), '')")
    }
    events_df = make_feed_df(spark, "play_feed", rows).withColumns(column_exprs)
    deserialized_df = deserialize_events(serialize_events(events_df).repartition(2))
    comparison_columns = [
        F.hex(name) if name == "playername" else name for name in events_df.columns
    ]
    assert deserialized_df.dtypes == events_df.dtypes
    assert values(deserialized_df, *comparison_columns) == values(
        events_df, *comparison_columns
    )
