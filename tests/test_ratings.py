"""Check ratings, estimates and clusters that SQL can't express against brute-force references built on SQL results."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from hooplake.analytics import queries as analytics
from hooplake.learning import queries as learning
from hooplake.learning.shooters import SHOT_SHARE_COLUMNS, find_archetypes
from hooplake.session import MAX_TASK_ROWS, scoped_settings
from hooplake.sources.feeds import Feeds
from tests.compare import assert_same_rows, run_sql, run_named_statement
from tests.rows import make_game as box_scores_of
from tests.rows import write_feeds


@pytest.fixture(params=["rough_feeds", "medium_feeds"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def solve_dense(equations):
    """Solve a linear system given as {variable: ({variable: coefficient}, right-hand side)} with a dense solver."""
    variable_index = {variable: i for i, variable in enumerate(equations)}
    matrix = np.zeros((len(variable_index), len(variable_index)))
    for variable, (coefficients, _) in equations.items():
        for other, coefficient in coefficients.items():
            matrix[variable_index[variable], variable_index[other]] = coefficient
    return dict(
        zip(
            variable_index,
            np.linalg.solve(matrix, [rhs for _, rhs in equations.values()]).tolist(),
        )
    )


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def test_adjusted_ratings_match_dense_solution(spark, feed_dir):
    regular_games = [
        game
        for game in run_named_statement("team_games", feed_dir)
        if game["season_type"] == "regular_season"
    ]
    games_by_team = group_rows(regular_games, "season_id", "team_id")
    equations = {}
    for team, games in games_by_team.items():
        coefficients = Counter({team: len(games) + 5})
        coefficients.subtract(
            (game["season_id"], game["opponent_id"]) for game in games
        )
        equations[team] = coefficients, 500 + sum(game["margin"] for game in games)
    ratings = solve_dense(equations)
    expected = [
        (
            *team,
            len(games),
            sum(game["margin"] for game in games) / len(games),
            ratings[team],
            sum(ratings[team[0], game["opponent_id"]] for game in games) / len(games),
        )
        for team, games in games_by_team.items()
    ]
    assert_same_rows(
        learning.team_adjusted_ratings(spark, feed_dir).collect(),
        expected,
        tolerance=1e-5,
    )


def reference_elo(feed_dir):
    ratings, history = defaultdict(lambda: 1500.0), []
    for (day,), games in sorted(
        group_rows(run_named_statement("team_games", feed_dir), "game_date").items()
    ):
        prev_ratings = ratings.copy()
        for (team,), team_games in group_rows(games, "team_id").items():
            expected_scores = [
                1
                / (
                    1
                    + 10
                    ** ((prev_ratings[game["opponent_id"]] - prev_ratings[team]) / 400)
                )
                for game in team_games
            ]
            actual_scores = [
                1 if game["margin"] > 0 else 0 if game["margin"] < 0 else 0.5
                for game in team_games
            ]
            ratings[team] += (
                20 * (sum(actual_scores) - sum(expected_scores)) / len(team_games)
            )
            history.append(
                (team, day, len(team_games), prev_ratings[team], ratings[team])
            )
    return history


def test_elo_matches_sequential_reference(spark, feed_dir):
    assert_same_rows(
        learning.team_elo_ratings(spark, feed_dir).collect(), reference_elo(feed_dir)
    )


def test_elo_matches_reference_when_days_exceed_task_row_limit(spark, rough_feeds):
    with scoped_settings(spark, {MAX_TASK_ROWS: "4"}):
        assert_same_rows(
            learning.team_elo_ratings(spark, rough_feeds).collect(),
            reference_elo(rough_feeds),
        )


def test_elo_keeps_games_with_ancient_dates(spark, tmp_path):
    days = ("0202-01-05", "1582-10-10", "2025-01-05")
    feed_dir = write_feeds(
        tmp_path,
        {"gamelog_feed": [row for day in days for row in box_scores_of(day, day)]},
    )
    with scoped_settings(spark, {MAX_TASK_ROWS: "2"}):
        assert_same_rows(
            learning.team_elo_ratings(spark, feed_dir).collect(),
            reference_elo(feed_dir),
        )


def test_playmaker_scores_match_dense_solution(spark, feed_dir):
    pairs = run_named_statement("assist_pairs", feed_dir)
    given = Counter()
    received = Counter()
    for pair in pairs:
        given[pair["passer_id"]] += pair["assists"]
        received[pair["scorer_id"]] += pair["assists"]
    players = set(given) | set(received)
    dangling_coefficients = {
        player: -0.85 / len(players) for player in players if not received[player]
    }
    equations = {
        player: (defaultdict(float, dangling_coefficients), 0.15) for player in players
    }
    for player in players:
        equations[player][0][player] += 1
    for pair in pairs:
        equations[pair["passer_id"]][0][pair["scorer_id"]] -= (
            0.85 * pair["assists"] / received[pair["scorer_id"]]
        )
    expected = [
        (player, given[player], received[player], score)
        for player, score in solve_dense(equations).items()
    ]
    assert_same_rows(
        learning.assist_network_rank(spark, feed_dir).collect(),
        expected,
        tolerance=1e-6,
    )


def test_state_values_match_dense_solution(spark, feed_dir):
    plays = sorted(
        run_named_statement("flagged_plays", feed_dir),
        key=lambda play: (play["game_id"], play["place"]),
    )
    coefficients = defaultdict(Counter)
    points = Counter()
    counts = Counter()
    for _, game_plays in groupby(plays, key=lambda play: play["game_id"]):
        game_plays = list(game_plays)
        states = [
            (play["season_id"], play["action_type"] or "", play["subtype"] or "")
            for play in game_plays
        ]
        for play, state, next_state in zip(game_plays, states, [*states[1:], None]):
            counts[state] += 1
            points[state] += play["points"]
            coefficients[state][state] += 1
            if next_state and not play["is_possession_end"]:
                coefficients[state][next_state] -= 1
    state_values = solve_dense(
        {state: (coefficients[state], points[state]) for state in counts}
    )
    expected = [(*state, counts[state], value) for state, value in state_values.items()]
    assert_same_rows(
        learning.possession_state_values(spark, feed_dir).collect(),
        expected,
        tolerance=1e-6,
    )


def test_player_counts_are_within_five_percent(spark, feed_dir):
    players_by_period = defaultdict(list)
    for play in run_named_statement("stg_plays", feed_dir):
        season = play["season_id"]
        month = play["game_date"][:7]
        for period in (
            ("month", season, month),
            ("season", season, None),
            ("all", None, None),
        ):
            players_by_period[period] += (
                [play["player_id"]] if play["player_id"] else []
            )
    estimates = analytics.approx_distinct_players(spark, feed_dir).collect()
    assert {row[:3]: row.events for row in estimates} == {
        period: len(ids) for period, ids in players_by_period.items() if ids
    }
    for row in estimates:
        assert row.players == pytest.approx(
            len(set(players_by_period[row[:3]])), rel=0.05
        )


def test_distance_quantiles_are_within_one_percent_rank_error(spark, feed_dir):
    plays = run_named_statement("plays_with_points", feed_dir)
    shots = [
        play
        for play in plays
        if play["is_shot"] and play["team_id"] and play["shot_distance"] is not None
    ]
    shots_by_team = group_rows(shots, "season_id", "team_id")
    estimates = analytics.approx_shot_distance_quantiles(spark, feed_dir).collect()
    assert {row[:2]: row.shots for row in estimates} == {
        team: len(team_shots) for team, team_shots in shots_by_team.items()
    }
    for row in estimates:
        distances = np.array([shot["shot_distance"] for shot in shots_by_team[row[:2]]])
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9), row[3:], strict=True):
            assert estimate in distances
            assert (
                (distances < estimate).mean() - 0.01
                <= quantile
                <= (distances <= estimate).mean() + 0.01
            )


def reference_shot_profiles(feed_dir):
    sql = """SELECT personid, list(shotdistance) FROM (SELECT DISTINCT * FROM play_feed)
        WHERE actiontype IN ('Made Shot', 'Missed Shot') AND personid <> 0 AND shotdistance IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 20"""
    bin_edges = [-np.inf, 4.5, 13.5, 22.5, np.inf]
    return {
        player: np.histogram(distances, bin_edges)[0] / len(distances)
        for player, distances in run_sql(sql, feed_dir)[1]
    }


def test_similar_shooters_match_brute_force_nearest_neighbours(spark, feed_dir):
    shares = reference_shot_profiles(feed_dir)
    neighbours_by_player = group_rows(
        learning.similar_shooters(spark, feed_dir).orderBy("position").collect(),
        "personid",
    )
    assert len(neighbours_by_player) == len(shares) > 1
    for (player,), rows in neighbours_by_player.items():
        distances = {
            other: np.linalg.norm(shares[player] - shares[other])
            for other in shares
            if other != player
        }
        assert [row.distance for row in rows] == pytest.approx(
            sorted(distances.values())[:5]
        )
        assert [row.distance for row in rows] == pytest.approx(
            [distances[row.neighbour_id] for row in rows]
        )


def test_archetypes_are_compact_clusters_around_stored_centroids(
    spark, warehouse, medium_feeds
):
    players = (
        find_archetypes(warehouse, Feeds(spark, medium_feeds).plays)
        .toPandas()
        .sort_values("personid")
    )
    shares = players[list(SHOT_SHARE_COLUMNS)].to_numpy()
    np.testing.assert_allclose(
        shares,
        [
            profile
            for _, profile in sorted(reference_shot_profiles(medium_feeds).items())
        ],
    )

    centroids = (
        spark.table(f"{warehouse.name}_gold.archetype_profiles")
        .orderBy("archetype")
        .toPandas()
    )
    assert centroids["archetype"].tolist() == [0, 1, 2, 3]
    squared_distances = (
        (shares[:, None] - centroids[list(SHOT_SHARE_COLUMNS)].to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == players["archetype"]).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.4 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.team_adjusted_ratings,
        learning.adjusted_plus_minus,
        learning.team_elo_ratings,
        learning.assist_network_rank,
        learning.possession_state_values,
        learning.similar_shooters,
        learning.shooter_archetypes,
        analytics.approx_distinct_players,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_feeds_return_no_rows(spark, empty_feeds, query):
    assert query(spark, empty_feeds).collect() == []
