"""Small random feeds that are far dirtier than real ones. All values are synthetic, and many are deliberately invalid.

Only the key columns are guaranteed non-null, and rows with the same key are exact duplicates. The data is skewed:
one game and one team account for about a third of the rows.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from hooplake.schemas import GAMELOG_FEED
from hooplake.session import MAX_BROADCAST_ROWS, MAX_TASK_ROWS

# With these limits the skewed game and team are split, the other games are not, and few lookups are broadcast.
LOW_ROW_LIMITS = {MAX_TASK_ROWS: "13", MAX_BROADCAST_ROWS: "3"}

DATES = (
    "1999-10-01 2024-09-29 2024-09-30 2024-10-01 2024-11-30 2024-12-01 2024-12-31 2025-01-01 2025-04-14 "
    "2025-04-20 2025-04-21 2025-12-24 2025-12-25 2025-12-25 2025-12-26 2025-12-29 2026-03-31"
).split()
LATER_DATES = ["2026-04-01", "2026-04-30"]
BAD_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-1-5",
    "12/25/2025",
    "2025-12-25 ",
    "2025-12-25\n",
    "2025-12-25T00:00",
]
SEASON_CODES = [22024] * 12 + [
    42024,
    42024,
    52024,
    62024,
    12024,
    32024,
    2,
    400000,
    92024,
    0,
    -22024,
    None,
]
NAMES = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "#Čaj 🏀",
    "\t",
    '"',
]
ACTIONS = ["Made Shot", "Missed Shot", "Free Throw", "Rebound"] * 3 + [
    "Turnover",
    "Foul",
    "Foul",
    "Substitution",
]
EDGE_CASE_ACTIONS = ["", "", None, "made shot", "Rebound ", "Block", "period"]
CLOCKS = ["PT11M43.00S", "PT05M00.00S", "PT04M59.90S", "PT00M02.90S", "PT00M03.00S"] * 2
BAD_CLOCKS = [
    None,
    "",
    "7:41",
    "PT7M41.00S",
    "xx01:02:03",
    "PT-1M+2.03S",
    "PT٠١M02.03S",
    "PT01M02.03S\n",
]
SCORES = [
    "",
    "",
    "0",
    "0",
    "2",
    "2",
    "3",
    "5",
    "10",
    "007",
    "00",
    None,
    " 4",
    "n/a",
    "12345",
    "-3",
]
SURNAMES = ["Ash", "Birch", "Birch", "Élan", "Van Oak", "ash", "", None]
DESCRIPTIONS = [
    None,
    "",
    "MISS",
    "miss",
    "BLK STL",
    "a Steal",
    "block",
    "(Ash 1 AST) ",
    "( 1 AST)",
    "SUB: Ash FOR Birch",
]
PAYMENT_METHODS = [
    None,
    "",
    "card",
    "Card",
    "pay'later",
    "tap.go",
    "a`b",
    "gift voucher",
    "chèque",
    "${env:X}",
    "\\",
]
FETCH_TIMES = [
    datetime(2026, 4, 30, 23),
    datetime(2026, 5, 1),
    datetime(2026, 5, 1, 0, 0, 0, 1),
]


def make_dirty_tables(seed: int, num_games: int = 70) -> dict[str, list[dict]]:
    """Generate rows for all seven feed tables, keyed by table name."""
    rng = Random(seed)
    game_ids = [f"{number:010d}" for number in rng.sample(range(1000), num_games + 8)]
    skewed_game_rows = [
        _random_box_score(rng, game_ids[0], team_id, "2025-12-25", 22025)
        for team_id in (1, 2)
    ]
    gamelogs = skewed_game_rows + [
        row
        for game_id in game_ids[1:num_games]
        for row in _random_game(rng, game_id, DATES)
    ]
    plays = _random_events(rng, game_ids[0], 250) + [
        row for game_id in game_ids[30:-4] for row in _random_events(rng, game_id, 12)
    ]
    refetched_gamelogs = [
        {**row, "fetched_at": fetched_at}
        for fetched_at in FETCH_TIMES
        for game_id in rng.sample(game_ids, 14)
        for row in _random_game(rng, game_id, DATES[-6:] + LATER_DATES)
    ]
    refetched_plays = [
        {**row, "fetched_at": fetched_at}
        for fetched_at in FETCH_TIMES
        for game_id in [game_ids[0], *rng.sample(game_ids[1:], 14)]
        for row in _random_corrected_plays(rng, game_id, plays)
    ]
    return {
        "gamelog_feed": _add_duplicates(rng, gamelogs),
        "play_feed": _add_duplicates(rng, plays) + [plays[-1]] * 40,
        "gamelog_refetch": _add_duplicates(rng, refetched_gamelogs),
        "play_refetch": _add_duplicates(rng, refetched_plays),
        "gamelog_files": [
            _random_csv_file(rng, file_number, game_ids) for file_number in range(30)
        ],
        "lake_objects": _random_listing(rng, gamelogs, game_ids),
        "payment_transactions": _add_duplicates(
            rng, [_random_payment(rng) for _ in range(40)]
        ),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(with_duplicates, len(with_duplicates))


def _usual_or_random(
    rng: Random, default, alternatives: list, default_probability: float = 0.85
):
    return default if rng.random() < default_probability else rng.choice(alternatives)


def _random_box_score(
    rng: Random,
    game_id: str,
    team_id: int,
    game_date: str | None,
    season_code: int | None,
) -> dict:
    int_values = {
        name: _usual_or_random(rng, rng.randrange(4), [None, -1], 0.95)
        for name in GAMELOG_FEED
    }
    double_values = {
        name: rng.choice([None, 0.125, -3.0, 1e-7])
        for name in int_values
        if GAMELOG_FEED[name] == "double"
    }
    return {
        **int_values,
        **double_values,
        "game_id": game_id,
        "team_id": team_id,
        "game_date": game_date,
        "season_id": season_code,
        "team_name": _usual_or_random(rng, f"Team {team_id}", NAMES, 0.7),
        "team_abbreviation": _usual_or_random(rng, "AAA", NAMES),
        "matchup": rng.choice(
            ["A vs. B", "A vs. B", "A @ B", "A @ B", "A VS. B", "", None]
        ),
        "wl": _usual_or_random(rng, rng.choice("WL"), [None, "", "w", "L "]),
    }


def _random_game(rng: Random, game_id: str, dates: list[str]) -> list[dict]:
    game_date = rng.choice(dates)
    season_code = rng.choice(SEASON_CODES)
    opponent_ids = rng.sample([0, 2, 3, 4, 2**53 + 1], _usual_or_random(rng, 1, [0, 2]))
    team_ids = [_usual_or_random(rng, 1, [5], 0.8), *opponent_ids]
    return [
        _random_box_score(
            rng,
            game_id,
            team_id,
            _usual_or_random(rng, game_date, dates + BAD_DATES),
            _usual_or_random(rng, season_code, SEASON_CODES),
        )
        for team_id in team_ids
    ]


def _random_events(rng: Random, game_id: str, count: int) -> list[dict]:
    return [
        _random_event(rng, game_id, rng.randrange(-2, count), action_id)
        for action_id in range(count)
    ]


def _random_event(
    rng: Random, game_id: str, action_number: int, action_id: int
) -> dict:
    player_id = rng.randrange(len(SURNAMES))
    side = rng.choice("hhv")
    assist_description = f"Jumper (2 PTS) ({rng.choice(SURNAMES)} {action_id} AST)"
    return {
        "gameid": game_id,
        "actionnumber": action_number,
        "actionid": action_id,
        "clock": _usual_or_random(rng, rng.choice(CLOCKS), BAD_CLOCKS),
        "period": rng.choice([1, 2, 3, 4, 4, 4, 5, 0, None]),
        "teamid": _usual_or_random(
            rng, 1 if side == "h" else 2, [0, 0, 0, 3, None], 0.75
        ),
        "teamtricode": rng.choice(["AAA", "BBB", "", None]),
        "personid": _usual_or_random(rng, player_id, [None, 1]),
        "playername": SURNAMES[player_id],
        "playernamei": SURNAMES[player_id] and f"A. {SURNAMES[player_id]}",
        "xlegacy": rng.choice([-51, -50, -1, 0, 49, 50, None]),
        "ylegacy": rng.choice([-1, 0, 120, None]),
        "shotdistance": rng.choice([-1, 4, 5, 13, 14, 22, 23, 35, 36, 70, None]),
        "shotresult": rng.choice(["Made", "", None]),
        "isfieldgoal": rng.choice([0, 1, None]),
        "scorehome": rng.choice(SCORES),
        "scoreaway": rng.choice(SCORES),
        "location": _usual_or_random(rng, side, ["", "H", None]),
        "description": _usual_or_random(rng, assist_description, DESCRIPTIONS, 0.4),
        "actiontype": _usual_or_random(rng, rng.choice(ACTIONS), EDGE_CASE_ACTIONS),
        "subtype": rng.choice(["Layup", "Technical", "", None]),
        "shotvalue": rng.choice([2, 2, 3, 3, 0, None]),
    }


def _random_corrected_plays(rng: Random, game_id: str, plays: list[dict]) -> list[dict]:
    """Generate a corrected version of a game with unchanged, updated, deleted and inserted events."""
    retained_rows = [
        row for row in plays if row["gameid"] == game_id and rng.random() < 0.8
    ]
    corrected_rows = [
        _usual_or_random(
            rng,
            row,
            [_random_event(rng, game_id, row["actionnumber"], row["actionid"])],
        )
        for row in retained_rows
    ]
    return corrected_rows + [_random_event(rng, game_id, i, 1000 + i) for i in range(3)]


def _random_csv_file(rng: Random, file_number: int, game_ids: list[str]) -> dict:
    header = rng.sample([*GAMELOG_FEED, "extra", "pts", "unused"], rng.choice([29, 31]))
    rows = [
        row
        for game_id in rng.sample(game_ids, 3)
        for row in _random_game(rng, game_id, DATES)
    ]
    edge_case_numbers = [
        "240.0",
        "240.5",
        "n/a",
        "007",
        "+1",
        "1e3",
        " 1",
        "-0",
        "1.",
        "99999999999999999999",
    ]
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.choice([0, 0, 1])
    )
    writer.writerow(_usual_or_random(rng, name.upper(), [name]) for name in header)
    lines = [
        [
            (
                None
                if name == "unused"
                else _usual_or_random(rng, row.get(name), edge_case_numbers, 0.95)
            )
            for name in header
        ]
        for row in rows
    ]
    writer.writerows(
        _usual_or_random(rng, _add_duplicates(rng, lines) + lines[:1], [[]])
    )
    csv_text = buffer.getvalue()
    folder = rng.choice(
        ["gamelogs/2018-19/regular_season"] * 4
        + ["gamelogs/a b=%/post", "gamelogs/flat"]
    )
    return {
        "file_path": f"root/{folder}/{file_number}{_usual_or_random(rng, '.csv', ['.CSV', '.csv.tmp'], 0.9)}",
        "modified_at": FETCH_TIMES[0],
        "csv_text": _usual_or_random(
            rng, csv_text, ["", csv_text.rstrip(), csv_text[:-25], csv_text + "\n"], 0.6
        ),
    }


def _random_listing(
    rng: Random, gamelogs: list[dict], game_ids: list[str]
) -> list[dict]:
    object_keys = {
        "/".join(
            [
                _usual_or_random(rng, "plays", ["Plays", "old/plays"], 0.95),
                rng.choice(["2024-25", "2025-26", "2025-26", "odd season"]),
                _usual_or_random(rng, "regular_season", ["post_season", "preseason"]),
                str(row["game_date"]),
                _usual_or_random(rng, row["game_id"], [*game_ids, "x1"])
                + _usual_or_random(rng, ".parquet", [".parquet.tmp"]),
            ]
        )
        for row in gamelogs
    }
    boundary_times = [
        datetime(2025, 12, 27, 7) + timedelta(seconds=offset)
        for offset in (-86400, -1, 0, 86399, 86400)
    ]
    return [
        {
            "object_key": key,
            "size_bytes": _usual_or_random(rng, 2**33, [0, -1]),
            "modified_at": rng.choice(boundary_times),
        }
        for key in sorted(object_keys)
    ]


def _random_payment(rng: Random) -> dict:
    return {
        "user_id": rng.choice(["walk-in", None]),
        "transaction_id": str(rng.randrange(9)),
        "payment_method": rng.choice(PAYMENT_METHODS),
        "payment_amount": rng.choice([None, -5, 7, 2**31 - 1]),
    }
