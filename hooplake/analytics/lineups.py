"""Infer both lineups and compute their stats for each stint between substitutions.

The feed has no lineup data. It records player actions, and substitutions that identify the outgoing player
but give only the incoming player's surname. Each appearance makes a player a lineup candidate for nearby
stints, and each side's top five candidates form its lineup. Evidence levels, from strongest to weakest:

* SEEN: the player entered or recorded an action earlier in the period and has not been substituted out since.
* IMPLIED: the player appears later in the period with no recorded entry, so either started the period or entered
  under an unresolved surname. Earlier appearances rank higher.
* CARRIED: the player finished an earlier period on court and does not appear in this one.

Inference spans the whole game, regardless of length. Each candidate row covers a range of stints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.analytics.substitutions import INCOMING_PLAYER_PATTERN
from hooplake.functions import events
from hooplake.functions.events import HOME, SUBSTITUTION, VISITOR
from hooplake.functions.measures import indicator, sum_if
from hooplake.operators.intervals import join_top_covering_intervals
from hooplake.operators.sequences import Sequences
from hooplake.operators.versions import top_n_per_key
from hooplake.plans.possessions import with_possession_ends
from hooplake.schemas import SEASON
from hooplake.session import materialize

PLAYERS_ON_COURT = 5
SIDES = {"home": HOME, "away": VISITOR}

SEEN, IMPLIED, CARRIED = range(3)

# Shortened names have the format "A. Surname".
_NAME_INITIAL_PATTERN = r"\A\S+\. "

# Actions that require a player to be on court. Technical fouls are an exception: bench players can receive them.
_COURT_ACTIONS = (
    events.MADE_SHOT,
    events.MISSED_SHOT,
    events.FREE_THROW,
    events.REBOUND,
    events.TURNOVER,
    events.FOUL,
    events.BLOCK,
    events.STEAL,
    "Jump Ball",
    "Violation",
    SUBSTITUTION,
)

_STINT_KEY = ["game_id", "stint_no"]
# Stint number bounds: `period_start` is inclusive; `period_end` and `game_end` are exclusive.
_BOUNDARY_COLUMNS = ["period_start", "period_end", "game_end"]


def build_lineup_stints(games: Sequences) -> DataFrame:
    """Return one row per stint with its position in the game, duration, and each side's players, possessions and points.

    `margin` is home minus away. `is_complete` is 1 if five players were found for both sides.
    """
    stint_events = materialize(_with_stint_numbers(games))
    stints = materialize(_aggregate_stints(stint_events))
    lineups = _select_lineups(
        _infer_candidate_ranges(_get_player_appearances(stint_events), stints), stints
    )
    empty_lineup = F.array().cast("array<bigint>")
    joined = stints.join(lineups, _STINT_KEY, "left").withColumns(
        {
            f"{side}_players": F.coalesce(f"{side}_players", empty_lineup)
            for side in SIDES
        }
    )
    is_complete = indicator(
        (F.size("home_players") == PLAYERS_ON_COURT)
        & (F.size("away_players") == PLAYERS_ON_COURT)
    )
    summary_cols = {
        "margin": F.col("home_points") - F.col("away_points"),
        "is_complete": is_complete,
    }
    return joined.withColumns(summary_cols).drop("period_no", *_BOUNDARY_COLUMNS)


def _with_stint_numbers(games: Sequences) -> DataFrame:
    """Select the required columns and number events, periods and stints. Each period or substitution batch starts a stint."""
    action = F.col("action_type")
    is_substitution = F.col("action_type") == SUBSTITUTION
    is_technical_foul = (action == events.FOUL) & F.col("subtype").contains(
        "Technical"
    ).eqNullSafe(True)
    is_on_court = action.isin(*_COURT_ACTIONS) & ~is_technical_foul
    derived_cols = {
        "hundredths": (F.col("minutes_left") * 60 + F.col("seconds_left")) * 100
        + F.col("miliseconds_left"),
        "team_id": F.nullifzero("team_id"),
        "player_id": F.when(is_on_court, F.nullifzero("player_id")),
        "name": F.col("player_name_shortened"),
        "entrant": F.when(
            is_substitution,
            _normalize_surname(
                F.regexp_extract("description", INCOMING_PLAYER_PATTERN, 1)
            ),
        ),
        "is_swap": is_substitution,
    }
    passthrough_cols = (*derived_cols, "quarter", "points", *SEASON)
    flagged = with_possession_ends(
        games.with_columns(**derived_cols), *passthrough_cols
    )

    starts_period = F.col("last_event").isNull() | (
        F.col("quarter") != F.col("last_quarter")
    )
    starts_batch = is_substitution & ~F.col("prev_action_type").eqNullSafe(SUBSTITUTION)
    numbered = flagged.with_previous(
        last_event=F.col("action_id"), last_quarter=F.col("quarter")
    ).with_running_sums(
        event_no=F.lit(1),
        period_no=indicator(starts_period),
        stint_no=indicator(starts_period | starts_batch),
    )
    event_cols = (*_STINT_KEY, "period_no", "event_no", "action_number", "location")
    return numbered.rows().select(*event_cols, "is_possession_end", *passthrough_cols)


def _normalize_surname(surname: Column) -> Column:
    """Trim and uppercase a surname, since case and spacing are inconsistent in the feed."""
    return F.upper(F.trim(surname))


def _aggregate_stints(stint_events: DataFrame) -> DataFrame:
    """Aggregate events by stint. Duration runs from its first non-null clock to that of the period's next stint."""
    clock = F.col("hundredths")
    side_filters = {
        side: F.col("location") == location for side, location in SIDES.items()
    }
    stints = stint_events.groupBy(*_STINT_KEY, *SEASON, "period_no").agg(
        F.max("quarter").alias("quarter"),
        F.min("action_number").alias("start_action_number"),
        F.max("action_number").alias("end_action_number"),
        F.min_by(clock, F.when(clock.isNotNull(), F.col("event_no"))).alias(
            "opening_clock"
        ),
        F.min(clock).alias("lowest_clock"),
        *(
            F.min(F.when(is_side, F.col("team_id"))).alias(f"{side}_team_id")
            for side, is_side in side_filters.items()
        ),
        *(
            sum_if(is_side, F.col("is_possession_end")).alias(f"{side}_possessions")
            for side, is_side in side_filters.items()
        ),
        *(
            sum_if(is_side, F.col("points")).alias(f"{side}_points")
            for side, is_side in side_filters.items()
        ),
    )
    stints = materialize(stints)
    stint_no = F.col("stint_no")
    team_aggs = {f"{side}_team": F.mode(f"{side}_team_id", True) for side in SIDES}
    with_teams = (
        Sequences.of(stints, ["game_id"], ["stint_no"])
        .with_totals(game_end=F.max(stint_no + 1), **team_aggs)
        .rows()
    )
    periods = Sequences.of(
        with_teams, ["game_id", "period_no"], ["stint_no"], superset=stints
    )
    # The clock only counts down, so a running minimum corrects for events that are numbered out of order.
    with_bounds = periods.with_totals(
        period_start=F.min(stint_no), period_end=F.max(stint_no + 1)
    ).with_running_minima(
        opening_clock=F.col("opening_clock"), quarter=F.col("quarter")
    )
    with_next_clock = with_bounds.with_neighbours(
        lambda window: {"next_clock": F.lead("opening_clock").over(window)}, ahead=1
    )
    closing_clock = F.coalesce("next_clock", F.least("lowest_clock", "opening_clock"))
    with_team_ids = with_next_clock.rows().withColumns(
        {f"{team_col}_id": F.col(team_col) for team_col in team_aggs}
    )
    with_duration = with_team_ids.select(
        *stints.columns,
        ((F.col("opening_clock") - closing_clock) / 100).alias("seconds"),
        *_BOUNDARY_COLUMNS,
    )
    return with_duration.drop("opening_clock", "lowest_clock")


def _get_player_appearances(stint_events: DataFrame) -> DataFrame:
    """Return one row per stint and observed player, flagging whether they `entered` during it and `stayed` on court."""
    player_id = F.col("player_id")
    side_key = ["game_id", "location"]
    event_no = F.col("event_no")
    team_events = stint_events.filter(F.col("location").isin(HOME, VISITOR))
    player_events = team_events.filter(player_id.isNotNull())

    # Resolve a surname to a player id only if it is unique within the game and side.
    names = player_events.select(*side_key, "player_id", "name").distinct()
    by_surname = names.groupBy(
        *side_key,
        _normalize_surname(F.regexp_replace("name", _NAME_INITIAL_PATTERN, "")).alias(
            "entrant"
        ),
    )
    roster = by_surname.agg(
        F.when(F.min(player_id) == F.max(player_id), F.min(player_id)).alias(
            "player_id"
        )
    ).dropna()
    incoming_players = (
        team_events.filter(F.col("entrant") != "")
        .drop("player_id")
        .join(roster, [*side_key, "entrant"])
    )

    appearance_key = [*side_key, "player_id", "stint_no"]
    appearances = player_events.select(
        *appearance_key, event_no, F.when(F.col("is_swap"), event_no).alias("left_at")
    ).unionByName(
        incoming_players.select(
            *appearance_key, event_no, event_no.alias("entered_at")
        ),
        allowMissingColumns=True,
    )
    return appearances.groupBy(appearance_key).agg(
        F.min(event_no).eqNullSafe(F.min("entered_at")).alias("entered"),
        (~F.max(event_no).eqNullSafe(F.max("left_at"))).alias("stayed"),
    )


def _infer_candidate_ranges(appearances: DataFrame, stints: DataFrame) -> DataFrame:
    """Infer candidate stint ranges from each appearance, bounded by the player's previous and next appearances."""
    appearance = F.struct("stint_no", "entered", "stayed", *_BOUNDARY_COLUMNS)
    with_bounds = materialize(
        appearances.join(stints.select(*_STINT_KEY, *_BOUNDARY_COLUMNS), _STINT_KEY)
    )
    with_adjacent = Sequences.of(
        with_bounds, ["game_id", "location", "player_id"], ["stint_no"]
    ).with_neighbours(
        lambda window: {
            "before": F.lag(appearance).over(window),
            "after": F.lead(appearance).over(window),
        },
        behind=1,
        ahead=1,
    )
    current = appearance
    previous = F.col("before")
    following = F.col("after")

    has_known_start = current.entered | (
        previous.stayed & (previous.period_start == current.period_start)
    ).eqNullSafe(True)
    implied_start = F.when(
        ~has_known_start, F.greatest(previous.stint_no, current.period_start)
    )
    # Re-entering with no recorded exit means the player left at an unknown point, so downgrade the evidence.
    is_exit_missing = (
        following.period_start.eqNullSafe(current.period_start) & following.entered
    )

    def build_range(strength: Column | int, start: Column, end: Column) -> Column:
        return F.struct(
            F.lit(strength).alias("strength"), start.alias("first"), end.alias("end")
        )

    forward_ranges = F.array(
        build_range(SEEN, current.stint_no, current.stint_no + 1),
        build_range(
            F.when(is_exit_missing, IMPLIED).otherwise(SEEN),
            current.stint_no + 1,
            F.least(following.stint_no, current.period_end),
        ),
        build_range(
            CARRIED,
            current.period_end,
            F.coalesce(following.period_start, current.game_end),
        ),
    )
    ranges = F.array_append(
        F.filter(forward_ranges, lambda _: current.stayed),
        build_range(IMPLIED, implied_start, current.stint_no),
    )
    return with_adjacent.rows().select(
        "game_id",
        "location",
        "player_id",
        current.stint_no.alias("seen_in"),
        F.inline(ranges),
    )


def _select_lineups(candidate_ranges: DataFrame, stints: DataFrame) -> DataFrame:
    """Select each side's top five candidates per stint by evidence level, breaking ties by nearest appearance."""
    seen_in = F.col("seen_in")
    looks_back = F.col("looks_back")
    with_direction = candidate_ranges.withColumn("looks_back", F.col("first") < seen_in)
    nearest_first = F.when(looks_back, seen_in).otherwise(-seen_in)
    positions = stints.select(
        *_STINT_KEY,
        F.col("stint_no").alias("position"),
        F.col("game_end").alias("length"),
    )
    candidates = join_top_covering_intervals(
        positions,
        with_direction,
        ["game_id"],
        ["location", "looks_back"],
        ["strength", nearest_first, "player_id"],
        PLAYERS_ON_COURT,
    )
    stint_distance = F.abs(seen_in - F.col("stint_no"))
    selected = top_n_per_key(
        candidates,
        [*_STINT_KEY, "location"],
        ["strength", stint_distance, "player_id"],
        PLAYERS_ON_COURT,
    )
    players = {
        side: F.when(F.col("location") == location, F.col("player_id"))
        for side, location in SIDES.items()
    }
    lineup_aggs = (
        F.sort_array(F.collect_list(player)).alias(f"{side}_players")
        for side, player in players.items()
    )
    return selected.groupBy(_STINT_KEY).agg(*lineup_aggs)
