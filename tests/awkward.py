"""Small input tables, all made up for the tests, with every kind of fault that jobs must bear."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import permutations

from hoopcast.schemas import BOX_COUNT_COLUMNS

MAX_INT = 2**31 - 1
HOT_TEAM = 100

# IDs 35 and 17 have the other league's prefix, 777 has neither, and 2**62 + 1 is inexact as a double.
TEAMS = {
    "M": [HOT_TEAM, 11, 12, 13, 14, 15, 35, 777, 2**62 + 1],
    "W": [31, 32, 33, 34, 36, 17],
}
UNLISTED_TEAM, IDLE_TEAM = 19, 18
SEASONS = [2023, 2024, 2025]

SEED_CODES = [
    "W01",
    "W02",
    "X16a",
    "X16b",
    "W7",
    "W101",
    "w03",
    " W04",
    "W",
    "",
    "W01\n",
    "R1",
]
TEAM_NAMES = [
    "",
    " padded ",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "NA",
    "#1",
    "Zoë",
    "x\\",
]
FORECASTERS = ["ann", "Ann", "a/b=c", "élan", "007", ""]
MALFORMED_IDS = [
    "",
    " ",
    "2024_11",
    "2024_11_12_13",
    "2024-11-12",
    "2024_11_12 ",
    "2024_11_12\n",
    "2024.0_11.0_12.0",
    "+2024_11_12",
    "2024__11_12",
    "２024_31_32",
    "2147483648_11_12",
    "2024_11_9223372036854775808",
]
RESULT_LINES = [
    None,
    "",
    "\r",
    "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT",
    '"2025","1","11","70","12","60","H","0"\r',
    ' 2025 , 2 , "11" ,70,12,060,NA,nan',
    "2025,3,11,70,12,60,,",
    '2025,4,11,70,12,60,"",""',
    "2025,5,11,70,12,60,h,0",
    "2025,6,11,70,12,60,H,NaN",
    "2025,7,11,NA,12,60,H,0",
    "2025,+8,11,70,12,60,H,0",
    "2025,９,11,70,12,60,H,0",
    "2025,10,11,2147483648,12,60,H,0",
    "2025,11,11,70.0,12,60,H,0",
    "2025,12,11,70,12,60,H",
    "2025,13,11,70,12,60,H,0,",
    '2025,14,11,70,12,60,H,"0',
    '2025,"15,11",70,12,60,H,0',
    "2025,16,\t11,70,12,60,H,0",
    "1," * 20_000,
    '"' + '""' * 20_000 + '"',
]
CITY_LINES = [
    '1,"Upper, ""Old"" Town",AB',
    "2, Padded ,NA",
    "2,Renamed,",
    "3,Short",
    '4,"Open,CD',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate skewed input tables: a third of the games involve one team, mostly on one day."""
    rng = random.Random(seed)
    regular = _make_results(rng, 700, range(8))
    tourney = _make_results(rng, 90, range(134, 137))
    matchup_ids = _make_matchup_ids()
    return {
        "regular_results": regular,
        "tourney_results": tourney,
        "box_scores": _make_box_scores(rng, regular),
        "tourney_seeds": _make_seeds(rng),
        "tourney_slots": _slots(rng),
        "teams": _make_teams(rng),
        "team_conferences": _make_conferences(rng),
        "rankings": _make_rankings(rng),
        "submission_template": [
            {"id": text, "stage": 2 if "2025" in text else 1} for text in matchup_ids
        ],
        "forecasts": _make_forecasts(rng, matchup_ids),
        "csv_lines": _make_csv_lines(rng, regular),
        "seasons": [
            {"season": season, "league": league, "day_zero": date(season - 1, 12, 27)}
            for league in TEAMS
            for season in SEASONS[1:]
        ],
    }


def _inject_edge_case(rng: random.Random, value, *edge_cases):
    return rng.choice([None, *edge_cases]) if rng.random() < 0.04 else value


def _assign_row_numbers(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign increasing row numbers that start below zero and have gaps of varying size."""
    row_no = -(2**20)
    for row in rows:
        row["row_no"] = row_no = row_no + rng.choice([1, 1, 2, 2**16])
    return rows


def _random_team(rng: random.Random, league: str):
    return _inject_edge_case(rng, rng.choice(TEAMS[league]), UNLISTED_TEAM, 31)


def _make_results(rng: random.Random, count: int, days: range) -> list[dict]:
    rows = []
    for _ in range(count):
        is_hot_key = rng.random() < 1 / 3
        league = "M" if is_hot_key else rng.choice("MW")
        season = rng.choice(SEASONS)
        day = days[1] if is_hot_key and rng.random() < 0.6 else rng.choice(days)
        teams = rng.sample(
            [
                HOT_TEAM if is_hot_key else _random_team(rng, league),
                _random_team(rng, league),
            ],
            2,
        )
        load_offset = timedelta(days=day, hours=rng.choice([0, 23, 95, 96, 400]))
        rows.append(
            {
                "league": league,
                "season": _inject_edge_case(rng, season, -1),
                "day_num": _inject_edge_case(rng, day, -MAX_INT - 1, MAX_INT),
                "w_team_id": teams[0],
                "w_score": _inject_edge_case(rng, rng.randint(68, 72), 2, MAX_INT),
                "l_team_id": teams[1],
                "l_score": _inject_edge_case(rng, rng.randint(66, 69), 0, -MAX_INT),
                "w_loc": _inject_edge_case(rng, rng.choice("HAN"), "h", "N ", ""),
                "num_ot": _inject_edge_case(rng, rng.choice([0, 0, 1, 3]), MAX_INT),
                "loaded_at": datetime(season - 1, 12, 27, tzinfo=UTC) + load_offset,
            }
        )
    duplicates = [
        row | {"loaded_at": row["loaded_at"] + timedelta(days=rng.choice([-9, 0, 9]))}
        for row in rng.choices(rows, k=count // 5)
    ]
    return _assign_row_numbers(rng, rows + duplicates)


def _make_box_scores(rng: random.Random, results: list[dict]) -> list[dict]:
    stat_columns = [f"{side}_{stat}" for side in "wl" for stat in BOX_COUNT_COLUMNS]
    hour_offsets = [-169, -168, 1, 168, 169]
    rows = [
        game
        | {column: _inject_edge_case(rng, rng.randint(0, 9)) for column in stat_columns}
        | {
            "phase": rng.choice(["regular", "regular", "tourney", "Regular"]),
            "w_score": _inject_edge_case(rng, game["w_score"], 1),
            "loaded_at": game["loaded_at"] + timedelta(hours=rng.choice(hour_offsets)),
        }
        for game in rng.choices(results, k=400)
    ]
    return _assign_row_numbers(rng, rows)


def _make_tournaments() -> list[dict]:
    return [
        {"league": league, "season": season, "tourney_id": tourney_id}
        for league in TEAMS
        for season in [*SEASONS, None]
        for tourney_id in (1, 2)
    ]


def _make_seeds(rng: random.Random) -> list[dict]:
    rows = [
        tournament
        | {
            "seed_code": _inject_edge_case(rng, code),
            "team_id": _random_team(rng, tournament["league"]),
        }
        for tournament in _make_tournaments()
        for code in rng.sample(SEED_CODES, 3) + SEED_CODES[:5]
    ]
    return _assign_row_numbers(rng, rows)


def _slots(rng: random.Random) -> list[dict]:
    slots = [
        ("X16", "X16a", "X16b"),
        ("R1", "W01", "X16"),
        ("R1", "W02", "W7"),
        ("R2", "W02", "W7"),
        ("Final", "R1", "R2"),
        ("Rematch", "Final", "R1"),
        ("Mirror", "R2", "R2"),
        ("Itself", "Itself", "W01"),
        ("Hen", "Egg", "W01"),
        ("Egg", "W02", "Hen"),
        ("AfterCycle", "Hen", "Final"),
        ("NoTeam", "Z09", "W01"),
    ]
    rows = [
        tournament
        | dict(
            zip(
                ["slot", "strong_seed", "weak_seed"],
                (_inject_edge_case(rng, x) for x in slot),
            )
        )
        for tournament in _make_tournaments()
        for slot in slots
    ]
    return _assign_row_numbers(rng, rows)


def _make_teams(rng: random.Random) -> list[dict]:
    teams = [(league, team) for league in TEAMS for team in TEAMS[league]] + [
        ("M", IDLE_TEAM)
    ]
    names = TEAM_NAMES + [None] * len(teams)
    return [
        {
            "team_id": team,
            "league": league,
            "team_name": name,
            "first_season": _inject_edge_case(rng, 2023),
        }
        for (league, team), name in zip(teams, names)
    ]


def _make_conferences(rng: random.Random) -> list[dict]:
    return [
        {
            "league": league,
            "team_id": _random_team(rng, league),
            "season": _inject_edge_case(rng, rng.choice(SEASONS)),
            "conf_abbrev": rng.choice(
                ["east", "EAST ", "west", " West", "Élite", " ", None]
            ),
        }
        for league in rng.choices("MW", k=80)
    ]


def _make_rankings(rng: random.Random) -> list[dict]:
    rows = [
        {
            "team_id": _random_team(rng, "M"),
            "season": _inject_edge_case(rng, rng.choice(SEASONS)),
            "ranking_day_num": _inject_edge_case(
                rng, rng.choice([0, 1, 5, 133, 134]), -MAX_INT - 1
            ),
            "system_name": _inject_edge_case(
                rng, rng.choice(["one", "One", "two"]), ""
            ),
            "ordinal_rank": _inject_edge_case(rng, rng.randint(1, 6), MAX_INT),
        }
        for _ in range(400)
    ]
    return rows + rows[:40]


def _make_matchup_ids() -> list[str]:
    teams = [*TEAMS["M"], *TEAMS["W"], UNLISTED_TEAM, IDLE_TEAM]
    matchup_ids = [
        f"{season}_{team1}_{team2}"
        for season in SEASONS
        for team1, team2 in permutations(teams, 2)
    ]
    return [
        *matchup_ids,
        "2024_11_11",
        "02024_11_012",
        "2024_011_012",
        "2030_11_12",
        *MALFORMED_IDS,
    ]


def _make_forecasts(rng: random.Random, matchup_ids: list[str]) -> list[dict]:
    edge_case_preds = [math.nan, math.inf, -0.1, 1.1, 5e-324]
    rows = [
        {
            "forecaster": rng.choice(FORECASTERS),
            "id": (
                "2024_100_11"
                if rng.random() < 1 / 3
                else _inject_edge_case(rng, rng.choice(matchup_ids))
            ),
            "pred": _inject_edge_case(
                rng, rng.choice([0.0, 0.3, 0.5, 1.0, rng.random()]), *edge_case_preds
            ),
        }
        for _ in range(1500)
    ]
    return _assign_row_numbers(
        rng, [*rows, {"forecaster": "once", "id": "2024_11_100", "pred": 0.7}]
    )


def _make_csv_lines(rng: random.Random, results: list[dict]) -> list[dict]:
    def sample_lines(count: int, *columns: str, extra_fields=lambda: []) -> list[str]:
        games = rng.choices(results, k=count)
        return [
            ",".join(map(str, [*(game[name] for name in columns), *extra_fields()]))
            for game in games
        ]

    result_columns = [
        "season",
        "day_num",
        "w_team_id",
        "w_score",
        "l_team_id",
        "l_score",
    ]
    key_columns = ["season", "day_num", "w_team_id", "l_team_id"]
    files = {
        "a/MRegularResults.csv": RESULT_LINES
        + sample_lines(60, *result_columns, "w_loc", "num_ot"),
        "b/MRegularResults.csv": sample_lines(
            60, *result_columns, extra_fields=lambda: ["NA", 1]
        ),
        "c/MRegularResults.csv": sample_lines(
            60, *result_columns, extra_fields=lambda: ["N", ""]
        ),
        "a/WRegularResults.csv": sample_lines(40, *result_columns, "w_loc", "num_ot"),
        "b/WRegularResults.csv": [],
        "MRegularResults.csv": sample_lines(3, *result_columns, "w_loc", "num_ot"),
        "a/mregularresults.csv": sample_lines(3, *result_columns, "w_loc", "num_ot"),
        "a/MGameCities.csv": sample_lines(
            150, *key_columns, extra_fields=lambda: [rng.choice([1, 2, 3, 4, "NA"])]
        ),
        "a/WGameCities.csv": sample_lines(
            80, *key_columns, extra_fields=lambda: [rng.randint(1, 5)]
        ),
        "a/Cities.csv": CITY_LINES,
        "a/Conferences.csv": ['east,"East, and more"', "west", ","],
    }
    rows = []
    for file_name, lines in files.items():
        received_at = datetime(2025, 3, rng.randint(1, 2), tzinfo=UTC)
        for line_no, line in enumerate(["header", *lines], start=1):
            row = {"line_id": len(rows), "line_no": line_no, "line": line}
            rows.append(row | {"file_name": file_name, "received_at": received_at})
    return rows + rng.sample(rows, 80)
