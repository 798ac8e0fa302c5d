"""A small synthetic dataset that covers edge cases in every input table. All names and texts are fictional."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchspark.sources import schemas

NAN, INFINITY = float("nan"), float("inf")

HOT_TEAM = "Big Land"
TEAMS = [
    "Aria",
    "Bolt, The",
    "Cédar",
    "Dune",
    "Elm Isles",
    "Fen",
    "Old Fen",
    "Gale",
    "Heath",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    "aria",
    "Aria\N{ZERO WIDTH SPACE}",
    "Big\xa0Land\t",
    "Du\x1fne\N{IDEOGRAPHIC SPACE}",
]

TOURNAMENTS = [
    None,
    "FIFA World Cup",
    "FIFA World Cup qualification",
    "UEFA Euro",
    "UEFA Euro qualification",
    "Copa América qualification",
    "Nations League",
    "nations league",
    "Friendly",
]
VENUES = [
    None,
    "",
    "NA",
    " Park ",
    'A "big",\\ ground\nnorth',
    "line\r\nend\r",
    "#1",
    '"',
    "\\",
]

RANKS = [None, *range(1, 9)]

ALIASES = [
    ("BigLand", "BL", "ranking"),
    ("OldFen", "Fen", "ranking"),
    ("Fen", "FenRepublic", "ranking"),
    ("BL", "BigLand", "elo"),
    ("FenRepublic", "Fen", "elo"),
    ("Unused", "Aria", "other"),
]

MALFORMED_DATES = [
    None,
    "",
    "soon",
    "0000-01-01",
    "2021-02-30",
    "2021-2-3",
    "13/13/2020",
    "2/30/2020",
    "0/5/2020",
    "1/1/20",
]
EDGE_CASE_DATES = [
    "0001-01-01",
    "10/10/1582",
    "29/2/2020",
    " 3 / 4 / 2021\n",
    "9999-12-31",
]

RESULT_LINES = [
    "date,home_team,away_team,home_score,away_score,tournament,venue,neutral",
    "2020-01-02,Aria,Dune,2,1,Friendly,Park,FALSE",
    '2020-01-02, Aria ,"Bolt, The",2.0,000000007,"The ""Cup""",,true',
    '2020-01-02,NA,"NA","",NA,,"' + "long, " * 5000 + '",maybe',
    "",
    " ",
    "date,home_team,away_team,home_score,away_score,tournament,venue,neutral",
    '2020-01-02,Aria,"Dune,2,1,Friendly,Park,FALSE',
    '2020-01-02,Aria,Dune,2,1,Friendly,Park,"FALSE',
    '2020-01-02,Aria,Dune,2,1,Friendly,The 6" Park,FALSE',
    "2020-01-02,Aria,Dune,2,1,Friendly,Park",
    "2020-01-02,Aria,Dune,2,1,Friendly,Park,FALSE,",
    "2021-02-29,Aria,Dune,x,1,Friendly,Park,FALSE",
    "2021-2-3,Aria,Dune,2,1,Friendly,Park,FALSE",
    ",,,,,,,",
    *(
        f"2020-01-02,Aria,Dune,1,{score},Friendly,Park,TRUE"
        for score in ("-1", "2.5", " 2", "1234567890", "٣", "w/o")
    ),
]

RANKING_FILES = {
    "plain.csv": [
        "rank_date,country_full,total_points,rank",
        "2025-01-02,Big Land,12.5,7.0",
        "2025-01-02,NA,,",
        "",
    ],
    "padded.csv": [
        ' rank,"rank_date",rank,country_full\xa0',
        '3,2025-01-02,x,"Bolt, The"',
        "none,2025-01-02,1,Aria",
    ],
    "faulty.csv": [
        "rank_date,total_points",
        "2025-13-01,1",
        "2025-01-02,1.",
        "2025-01-02,1e3",
        "2025-01-02",
        '1,"2',
    ],
    "dateless.csv": ["Rank_Date,rank", "2025-01-02,1"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table.

    The data is skewed: one team accounts for a third of the home and away values, often many times a day.
    """
    rng = random.Random(seed)
    start_dates = [
        date(1992, 12, 28),
        date(2010, 6, 1),
        date(2023, 12, 28),
        date(2026, 4, 29),
        date(2026, 6, 1),
    ]
    match_dates = [
        start + timedelta(offset) for start in start_dates for offset in range(0, 12, 2)
    ]

    def random_team(*extra_teams: str) -> str | None:
        return rng.choice(
            [HOT_TEAM] * 18 + TEAMS * 3 + EDGE_CASE_NAMES + list(extra_teams) * 6
        )

    def random_match_fields() -> tuple:
        scores = rng.choices([None, -1, 0, 1, 2, 3, 9], [4, 1, 8, 8, 6, 3, 1], k=2)
        metadata = (
            rng.choice(TOURNAMENTS),
            rng.choice(VENUES),
            rng.choice([None, True, False]),
        )
        return rng.choice(match_dates), random_team(), random_team(), *scores, *metadata

    def random_number(low: int, high: int) -> float | None:
        return rng.choice([None, NAN, -INFINITY] + [float(rng.randint(low, high))] * 30)

    def random_rating_date() -> date:
        return rng.choice(match_dates) + timedelta(rng.choice([-1, 0, 1]))

    def random_date_string() -> str | None:
        day = random_rating_date()
        valid_dates = [
            day.isoformat(),
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%d/%m/%Y}",
        ]
        return rng.choice(valid_dates * 20 + MALFORMED_DATES + EDGE_CASE_DATES)

    def random_timestamp() -> datetime:
        return datetime(2026, 5, 31, 22, tzinfo=timezone.utc) + timedelta(
            hours=rng.randrange(4)
        )

    def random_forecast() -> tuple:
        typical = [
            tuple(rng.choices([0.0, 0.1, 0.25, 0.29, 0.4, 0.55, 0.58, 1.0], k=3))
        ] * 20
        probs = rng.choice(
            [
                *typical,
                (0.0, 0.0, 0.0),
                (NAN, 0.5, 0.5),
                (None, 0.2, 0.2),
                (20.0, 50.0, 30.0),
            ]
        )
        return *probs, *rng.choices(
            [None, NAN, INFINITY, 0.0, 0.5, 1.5, 2.5, 0.83, 31.0],
            [1] * 4 + [9] * 5,
            k=2,
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        duplicated = (
            rows + rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 3)
        )
        return rng.sample(duplicated, len(duplicated))

    ids = rng.sample(range(-(2**40), 2**62), 420)
    groups = {
        "A": [HOT_TEAM, "BL", *TEAMS[:3]],
        "B": [HOT_TEAM, *TEAMS[3:8]],
        "C": ["Aria", "Dune", "Nowhere"],
    }
    groups |= {"lone": ["Heath"], "idle": ["Zed", "Yon", "Émer"]}
    updates = [
        (
            n,
            rng.choice(ids[370:]),
            random_timestamp(),
            rng.random() < 0.25,
            *random_match_fields(),
        )
        for n in range(90)
    ]
    models = ("owl", "Owl", "búho")
    forecasts = [
        (id_, model, random_timestamp(), *random_forecast())
        for id_ in ids
        for model in models
        if rng.random() < 0.95
    ]
    forecasts += [
        (id_, f"once {id_}", random_timestamp(), 0.2, 0.5, 0.3, 1.0, 2.0)
        for id_ in ids[:4]
    ]
    return {
        "match_results": [(id_, *random_match_fields()) for id_ in ids[:400]],
        "team_rankings": [
            (
                n,
                1 + n // 70,
                random_rating_date(),
                random_team("BL", "Fen Republic"),
                random_number(900, 903),
                rng.choice(RANKS),
            )
            for n in range(210)
        ],
        "elo_ratings": with_duplicates(
            [
                (
                    n,
                    random_date_string(),
                    random_team(),
                    random_number(1000, 2000),
                    random_number(-9, 9),
                )
                for n in range(300)
            ]
        ),
        "team_aliases": ALIASES,
        "team_groups": with_duplicates(
            [(member, name) for name, members in groups.items() for member in members]
        ),
        "pairings": [(n, random_team("BL"), random_team("Nowhere")) for n in range(80)],
        "forecast_log": with_duplicates(forecasts),
        "result_updates": with_duplicates(updates),
        "result_lines": [
            ("results.csv", n, line) for n, line in enumerate(RESULT_LINES, 1)
        ],
        "ranking_lines": [
            ("headless.csv", 2, "2025-01-02,Aria,1,1"),
            *(
                (name, n, line)
                for name, lines in RANKING_FILES.items()
                for n, line in enumerate(lines, 1)
            ),
        ],
    }


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table to Parquet with its declared schema and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(getattr(schemas, name.upper()).struct)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
