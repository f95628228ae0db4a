"""Resolve each substitution's outgoing and incoming players. The feed gives only the incoming player's surname."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.events import HOME, SUBSTITUTION, VISITOR
from hooplake.operators.sequences import Sequences
from hooplake.schemas import EVENT_KEY, EVENT_ORDER
from hooplake.session import materialize

# Substitution descriptions have the format "SUB: <incoming> FOR <outgoing>".
INCOMING_PLAYER_PATTERN = r"(?s)\ASUB: (.+?) FOR "

_SIDE_KEY = ["game_id", "location"]


def resolve_substitutions(games: Sequences) -> DataFrame:
    """Return one row per home or visitor substitution. The staged plays must include the feed's `playername`.

    `candidates` counts the team's other players with a matching surname on any event. Players whose previous event
    was a substitution out, or who have none, rank first. Ties are broken by earliest next event, then lowest ID.
    """
    is_sub = F.col("action_type").eqNullSafe(SUBSTITUTION)
    name_in = F.when(
        is_sub,
        F.nullif(
            F.regexp_extract("description", INCOMING_PLAYER_PATTERN, 1), F.lit("")
        ),
    )
    team_events = games.rows().filter(F.col("location").isin(HOME, VISITOR))
    parsed = team_events.withColumns(
        {"player_id": F.nullifzero("player_id"), "is_swap": is_sub, "name_in": name_in}
    )
    events = materialize(
        parsed.select(
            *EVENT_KEY, "location", "player_id", "playername", "is_swap", "name_in"
        )
    )

    subs = events.filter("is_swap").select(
        *EVENT_KEY, "location", F.col("player_id").alias("player_out_id"), "name_in"
    )
    player_events = events.dropna(subset="player_id")
    roster = player_events.select(
        *_SIDE_KEY, F.col("playername").alias("name_in"), "player_id"
    ).distinct()
    candidates = subs.join(roster, [*_SIDE_KEY, "name_in"]).filter(
        ~F.col("player_id").eqNullSafe(F.col("player_out_id"))
    )

    rank_key = F.struct(
        F.col("last_left").eqNullSafe(False),
        F.col("next_event").isNull(),
        "next_event",
        "player_id",
    )
    resolved = (
        _with_adjacent_player_events(candidates, player_events)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("candidates"),
            F.min(rank_key)["player_id"].alias("player_in_id"),
        )
    )
    return subs.join(resolved, list(EVENT_KEY), "left").withColumn(
        "candidates", F.zeroifnull("candidates")
    )


def _with_adjacent_player_events(
    candidates: DataFrame, player_events: DataFrame
) -> DataFrame:
    """Add `last_left` and `next_event` to each candidate row from that player's previous and next events."""
    key_cols = [*_SIDE_KEY, "player_id", *EVENT_ORDER]
    timeline = player_events.select(*key_cols, "is_swap").unionByName(
        candidates.select(key_cols), allowMissingColumns=True
    )
    reverse_order = {f"reversed_{name}": F.bitwise_not(name) for name in EVENT_ORDER}
    player_sequences = Sequences.of(
        timeline.withColumns(reverse_order), [*_SIDE_KEY, "player_id"], EVENT_ORDER
    )
    event_position = F.when(F.col("is_swap").isNotNull(), F.struct(*EVENT_ORDER))
    lagged = player_sequences.with_previous(last_left=F.col("is_swap"))
    return (
        lagged.ordered_by(*reverse_order)
        .with_previous(next_event=event_position)
        .rows()
        .filter(F.col("is_swap").isNull())
    )
