"""Generate source tables of dirty data, with low cardinality so ties and collisions are common.

All rows added here, including the corrupted text and the SQL fragments, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchform.schemas import CORE_HEADERS, COUNT_COLUMNS, SOURCE_SCHEMAS
from tests.helpers import arrow_table

FIRST_ID = 10**10
CLUBS = [
    "Alder",
    "Birch & Co",
    "Cédar Town",
    "Dune, Old",
    "Elm’s",
    "ALDER",
    "Żubr",
    "𝔽ir",
    "ｆir",
]
SPELLINGS = CLUBS * 4 + [
    " Alder",
    "Elm’s\t",
    "\xa0Żubr\N{EM SPACE}",
    "",
    " ",
    None,
    "???",
    "é",
]
FIXTURE_SPELLINGS = SPELLINGS + [
    "Alder FC",
    "Birch and Co",
    "Cedar Twn",
    "Town Cédar",
    "Old Dune",
    "TBC",
    "Ω",
]
DIVISIONS = ["X1"] * 6 + ["X2"] * 3 + ["X3", "", None]
LEAGUES = ["Oak League"] * 5 + ["O'Pine & Yew"] * 3 + ["All", "oak league", "", None]
DAYS = [date(2024, 12, 20) + timedelta(days) for days in range(0, 90, 4)] + [None]


def write(sample_dir: Path, output_dir: Path) -> None:
    """Copy the tables in ``sample_dir`` to ``output_dir`` with the edge-case rows appended."""
    for name, rows in _generate_tables(random.Random(7)).items():
        generated_table = arrow_table(SOURCE_SCHEMAS[name], rows)
        sample_table = pq.read_table(sample_dir / f"{name}.parquet").cast(
            generated_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, generated_table]),
            output_dir / f"{name}.parquet",
        )


def _generate_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice

    def random_timestamp() -> datetime:
        return datetime(2025, 1, 1) + timedelta(days=choice([-9, 0, 0, 30, 60, 61]))

    def random_fixture(team_names: list) -> dict:
        return {
            "match_date": choice(DAYS),
            "home_team": choice(team_names),
            "away_team": choice(team_names),
        }

    def random_match() -> dict:
        return {
            "season": choice(["2324", "2425", "2425"]),
            "div_code": choice(DIVISIONS),
            **random_fixture(SPELLINGS),
            "kick_off": choice(["15:00", None]),
            "ftr": choice([*"HHHDDAAA", "h", "", None]),
            "htr": choice([*"HDA", None]),
            **{
                name: choice([0, 0, 1, 1, 1, 2, 2, 3, 7, 7, -1, None])
                for name in COUNT_COLUMNS
            },
        }

    def assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [{id_column: FIRST_ID + i, **row} for i, row in enumerate(rows)]

    matches = [random_match() for _ in range(500)]
    odds = [1.0, 0.0, 1.5, 2.25, 4.0, float("nan"), float("inf"), None]
    match_results = [
        {
            **row,
            "referee": choice(["R Ash", " R Ash", "r ash", "", None]),
            "odds_home": choice(odds),
            "odds_away": choice(odds),
            "loaded_at": random_timestamp(),
        }
        for row in matches
        + [matches[0]] * 12
        + [{**row, "fthg": 5} for row in matches[:40]]
    ]
    messages = []
    for row in rng.choices(matches[:60], k=90) + [random_match() for _ in range(60)]:
        sent_at = random_timestamp()
        delay = timedelta(seconds=choice([-1.5, 0, 3600, 3600.9, 3601, 90000]))
        overrides = {"ftag": choice([0, 4, None]), "voided": rng.random() < 0.25}
        messages.append(
            {**row, **overrides, "sent_at": sent_at, "received_at": sent_at + delay}
        )
    messages = assign_ids("update_id", messages)
    league_by_division = {"X1": "Oak League", "X2": "O'Pine & Yew"}
    fixtures = [
        {"league": choice(LEAGUES), **random_fixture(FIXTURE_SPELLINGS)}
        for _ in range(150)
    ]
    fixtures += [
        {**row, "league": league_by_division.get(row["div_code"])}
        for row in matches[:60]
    ]
    fixtures = [
        {
            **row,
            "kick_off": choice(["15:00", "9:30", "TBC", "", None]),
            "listed_at": random_timestamp(),
        }
        for row in fixtures + fixtures[:20]
    ]
    requests = [
        {
            "requested_at": random_timestamp(),
            "league": choice(LEAGUES),
            **random_fixture(SPELLINGS),
            "filter_league": choice([*LEAGUES, 'x" or 1=1 --']),
            "filter_date": choice(
                [str(choice(DAYS)), "All", "All", None, "", "2025-1-1"]
            ),
            "sort_by": choice(
                ["Match_Date", "Rank_Diff", "Home_Rank", "Away_Rank", "", None, "1;"]
            ),
        }
        for _ in range(120)
    ]
    pages = [
        {"url": "saved", "fetched_at": random_timestamp(), "html": _generate_page(rng)}
        for _ in range(14)
    ]
    files = [
        {
            "season": season,
            "file_div": division,
            "fetched_at": random_timestamp(),
            "csv_bytes": _file(rng, division),
        }
        for season in ("2324", "2425")
        for division in ["X1"] * 10 + ["X2", "X2", "X3"]
    ]
    for content in (None, b"", b"\xef\xbb\xbf", b"Div,Date\r\n", b"\nX4,1/1/25"):
        files.append({**files[-1], "file_div": "X4", "csv_bytes": content})
    alias_chain = [(f"Link {i}", f"Link {i + 1}") for i in range(11)]
    return {
        "match_results": assign_ids("result_id", match_results),
        "result_updates": messages + messages[::7],
        "result_files": assign_ids("file_id", files),
        "fixture_pages": assign_ids("page_id", pages),
        "fixture_list": assign_ids("fixture_id", fixtures),
        "page_requests": assign_ids("request_id", requests),
        "leagues": [
            ("X1", "Oak League", "Woodland", 1),
            ("X2", "O'Pine & Yew", "Woodland", 2),
            ("X4", "All", None, None),
        ],
        "team_aliases": [
            *[("Alder FC", "Alder"), ("Alder FC", "Alder"), ("Alder FC", "Żubr")],
            *[("Alder", "Alder"), ("Old Dune", "Dune, Old"), (" Elm’s", "Elm’s")],
            *[
                ("TBC", None),
                ("TBC", None),
                (None, "Lonely"),
                (None, None),
                ("", "???"),
            ],
            *[
                ("Ring A", "Ring B"),
                ("Ring B", "Ring A"),
                ("Tail", "Ring B"),
                ("ΟΔΟΣ", "οδος"),
            ],
            *[("Tri A", "Tri B"), ("Tri B", "Tri C"), ("Tri C", "Tri A"), *alias_chain],
        ],
    }


def _generate_page(rng: random.Random) -> str:
    dates = [
        "Sat 28/12",
        "Thurs 09/01",
        "Weds 1/1",
        "Sun 30/02",
        "Thu 29/02",
        "Today",
        "_5/1",
    ]
    dates += [
        "Étape 13/01",
        "Sat&nbsp;05.01 ",
        "Fri 17/01/2025",
        "Tues 02/07",
        "7",
        "09/001",
    ]
    rows = [f"<tr class='day'><th>{text}</th></tr>" for text in dates]
    rows += [
        f"<tr><th><img alt='>'>{league}</th></tr>"
        for league in (" Oak League\n", " Cup", "")
    ]
    rows += [
        "<TR><TH>&#160;O&apos;Pine &amp; Yew</TH></TR>",
        "<tr><th> Oak League</th></tr>",
    ] * 3
    matchups = ["Alder FC v Elm&rsquo;s"] * 8 + [
        "<b>&#x17b;ubr</b> v <i>Alder</i> v Extra"
    ] * 4
    matchups += [
        " v Alder",
        "  v Alder",
        "Alder v ",
        "Alder V Elm",
        "1 < 2 v &lt;xtd&gt;",
    ]
    matchups += ["&amp;lt; &#146; &eacute &nosuch; v <&#116;d>"]
    matchups += ["A<!-- <td> -->lder v Birch &am<b></b>p; Co<script>'</td>'</script>"]
    for matchup in matchups:
        kick_off = rng.choice(["15:00", " 15:00 ", "19:45", ""])
        rows.append(f'<tr><td title="a > b">{matchup}</td>\n<td>{kick_off}</td></tr>')
    rows += [
        "<tr></tr>",
        "<tr><td>One v Cell</td></tr>",
        "<!-- <tr><td>A v B</td><td></td></tr> -->",
    ]
    rows += ["</tbody><thead><tr><td>A v B</td><td>1</td></tr></thead><tbody id=next>"]
    rows += [
        "<tr><th>Sat 25/01</th><td>Alder v Żubr</td><td>12</td></tr>",
        "<style>tr{}</style>",
    ]
    return f"<!DOCTYPE html><table><tbody>{''.join(rng.choices(rows, k=120))}</tbody></table>"


def _file(rng: random.Random, division: str) -> bytes:
    choice = rng.choice
    headers = [name for name in CORE_HEADERS if rng.random() > 0.04]
    if rng.random() < 0.5:
        headers.insert(11, "Referee")
    team_names = [
        "Alder",
        " Alder",
        "Cédar Town",
        '"Dune, Old"',
        "Elm’s",
        '"The ""Firs"""',
        "",
    ]
    values_by_header = {
        "Div": [division] * 9 + ["X9", ""],
        "Date": ["01/02/2025", "1/2/25", "08/02/25", "29/02/24"] * 2
        + ["29/02/25", " 1/2/25", "x"],
        "Time": ["15:00", '""'],
        "HomeTeam": team_names,
        "AwayTeam": team_names,
        "FTR": [*"HDA", ""],
        "HTR": ["D"],
        "Referee": ['"Ash, R"', 'R "Red" Ash'],
        "FTHG": [
            "0",
            "1",
            " 2 ",
            "+3",
            "-1",
            "1.5",
            "",
            '"4"',
            "2147483648",
            "007",
            "1e1",
            "\t1",
        ],
    }
    lines = [",".join([*headers, "OddsH"])]
    for _ in range(25):
        fields = [
            choice(values_by_header.get(name, ["1"] * 30 + ["2"])) for name in headers
        ]
        lines.append(
            ",".join(choice([fields] * 9 + [fields[:6], fields * 2, [""] * 9, []]))
        )
    return (
        choice(["\n", "\r\n"])
        .join(lines + lines[-2:])
        .encode(choice(["cp1252", "utf-8-sig"]))
    )
