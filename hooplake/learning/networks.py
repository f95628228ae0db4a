"""Graph propagation models: PageRank over assists and expected points per possession state."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hooplake.functions.measures import sum_if
from hooplake.operators.propagation import propagate
from hooplake.operators.sequences import Sequences
from hooplake.plans.possessions import with_possession_ends
from hooplake.session import materialize

DAMPING = 0.85


def compute_playmaker_scores(assists: DataFrame) -> DataFrame:
    """Compute weighted PageRank over the assist network, with edges from scorer to passer. Scores average 1.

    Dangling nodes (players who were never assisted) redistribute their rank uniformly. That only scales all
    scores by a constant, so the iterations omit it and the final normalization accounts for it.
    """
    pairs = materialize(
        assists.groupBy("passer_id", "scorer_id").agg(F.sum("assists").alias("assists"))
    )
    by_player = pairs.unpivot(
        "assists", ["passer_id", "scorer_id"], "role", "personid"
    ).groupBy("personid")
    players = materialize(
        by_player.agg(
            sum_if(F.col("role") == "passer_id", F.col("assists")).alias(
                "assists_given"
            ),
            sum_if(F.col("role") == "scorer_id", F.col("assists")).alias(
                "assists_received"
            ),
        )
    )
    league = F.lit("league").alias("system")
    edges = pairs.join(players, F.col("scorer_id") == F.col("personid")).select(
        league,
        F.col("passer_id").alias("node"),
        F.col("scorer_id").alias("source"),
        (DAMPING * F.col("assists") / F.col("assists_received")).alias("weight"),
    )
    constants = players.select(
        league, F.col("personid").alias("node"), F.lit(1 - DAMPING).alias("constant")
    )
    ranks = propagate(constants, edges, start=1)
    score = F.col("value") / ranks.agg(F.avg("value")).scalar()
    return players.join(
        ranks.select(F.col("node").alias("personid"), score.alias("score")), "personid"
    )


def compute_state_values(games: Sequences) -> DataFrame:
    """Compute the expected points from each state through the end of the possession, per season.

    A state is an (action type, subtype) pair. Events are aggregated once into state transition counts, and the
    iterations run only on those counts.
    """
    state = F.struct(
        *(
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("action_type", "subtype")
        )
    )

    def next_state(window: WindowSpec) -> dict[str, Column]:
        return {
            "successor": F.when(
                F.col("is_possession_end") == 0, F.lead(state).over(window)
            )
        }

    events = with_possession_ends(
        games, "subtype", "points", "season_id"
    ).with_neighbours(next_state, ahead=1)
    by_transition = events.rows().groupBy(
        F.col("season_id").alias("system"), state.alias("state"), "successor"
    )
    counts = by_transition.agg(
        F.count("*").alias("count"), F.sum("points").alias("points")
    )
    transitions = materialize(
        counts.withColumns(
            {"node": F.to_json("state"), "source": F.to_json("successor")}
        )
    )

    # Dividing by the exit count solves self-loops in closed form; iterating on them would converge very slowly.
    is_exit = ~F.col("node").eqNullSafe(F.col("source"))
    states = transitions.groupBy("system", "node", "state").agg(
        F.sum("count").alias("events"),
        sum_if(is_exit, F.col("count")).alias("exits"),
        F.sum("points").alias("scored"),
    )
    edges = transitions.filter(F.col("node") != F.col("source")).join(
        states.drop("state"), ["system", "node"]
    )
    values = propagate(
        states.withColumn("constant", F.col("scored") / F.col("exits")),
        edges.withColumn("weight", F.col("count") / F.col("exits")),
    )
    return states.join(values, ["system", "node"]).selectExpr(
        "system AS season_id",
        "state.action_type",
        "state.subtype",
        "events",
        "value AS expected_points",
    )
