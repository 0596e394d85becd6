"""Generate a small dataset with a high rate of edge cases.

All data is synthetic, including the deliberately malformed numbers, dates, HTML and CSV. The low
cardinality of teams and dates causes key collisions, and the data is skewed so that one team
accounts for a third of the rows.
"""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime, timedelta
from html import escape
from pathlib import Path
from random import Random

from formline.schemas import (
    CELL_COLUMNS,
    DEFENSE_COLUMNS,
    MATCH_COLUMNS,
    OFFENSE_COLUMNS,
    PAGE_HEADERS,
    PREDICTION_COLUMNS,
    STAT_COLUMNS,
)
from tests.support.tables import Record, write_table

# "Twin Town" maps to two codes, and EEE's name collides with another team's code.
TEAM_NAMES = {
    "AAA": "Alder Ants",
    "BBB": "Birch Bees",
    "CCC": "Twin Town",
    "DDD": "Twin Town",
    "EEE": "AAA",
    "FFF": "Fir Foxes",
    "GGG": "Gorse Geese",
    "ＡＺ": "Wide Letters",
    "\U0001d400Z": "Astral Letters",
    "GUEST": "Guest Selects",
}
LEAGUES = (
    ("AAA", "BBB", "CCC", "DDD", "UNLISTED"),
    ("FFF", "GGG"),
    ("ＡＺ", "\U0001d400Z"),
)
EDGE_CASE_NAMES = (
    None,
    "",
    "Old Alder",
    "birch bees",
    " Fir Foxes",
    'Say "hi", \\ then\r\nleave\r\n',
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        "NA",
        "NaN",
        "-nan",
        "inf",
        "-Infinity",
        "1e999",
        "--",
        "7d",
        "0x10",
        "3,400",
    ),
    *(
        "7.",
        ".5",
        "+3",
        "-2",
        "-0",
        " 12\t",
        "\x0b4\x0c",
        "1E1",
        "\N{NBSP}7",
        "٧",
        "7\n",
        "\x015",
    ),
)
EDGE_CASE_SEASONS = (
    "2025.0",
    " 2024 ",
    "2025.5",
    "next",
    "1677",
    "2261",
    "2147483647",
    "9e9",
)
WIN_LOSS_RECORDS = ("1-0", "4-2", "3-3-1", "0-0", None, "4-", "Oct-2", "1-2-3-4")
EDGE_CASE_WEEKS = (None, "Wild Card", "3.0", "2.5", "-1", "NA")
DATES = (
    *(
        "March 9",
        "September 7",
        "September 14",
        "September 15",
        "October 5",
        "October 31",
    ),
    *(
        "November 1",
        "November 2",
        "November 23",
        "December 3",
        "December 14",
        "January 4",
    ),
)
EDGE_CASE_DATES = (
    *(None, "Playoffs", "january 4", " SEPTEMBER\t 07 "),
    *("November 31", "Sep. 7", "February 29"),
)
TIMES = ("1:00PM ET", "1:00PM ET", "8:20PM ET", "12:00AM ET", "2:30AM ET")
EDGE_CASE_TIMES = (
    *(None, "TBD", "1:00PM CT", "01:5pmET"),
    *("12:00PM", "0:30AM ET", "1:60PM ET", "1:00 PM ET"),
)
# The second run falls on the previous day in the New York time zone.
FORECAST_RUN_TIMES = (
    datetime(2024, 9, 10, 12),
    datetime(2025, 9, 15, 3, 30),
    datetime(2025, 11, 2, 5, 0, 0, 250),
)


def write_edge_case_tables(data_dir: Path, seed: int = 1, num_games: int = 420) -> None:
    """Write all six input tables."""
    rng = Random(seed)
    match_records = [
        record for _ in range(num_games) for record in _generate_game_rows(rng)
    ]
    row_ids = rng.sample(range(-50, 10 * len(match_records)), len(match_records))
    tables = {
        "team_names": [
            {"code": code, "name": name} for code, name in TEAM_NAMES.items()
        ],
        "match_rows": [
            {"row_id": row_id} | record
            for row_id, record in zip(row_ids, match_records, strict=True)
        ],
        "match_updates": _generate_updates(rng, match_records),
        "forecast_rows": _generate_forecasts(rng, match_records),
        "match_files": _generate_files(rng, match_records),
        "site_pages": _generate_pages(rng, match_records),
    }
    for name, records in tables.items():
        write_table(data_dir / f"{name}.parquet", name, records)


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: tuple, probability: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_game_rows(rng: Random) -> list[Record]:
    """Generate the rows for one game.

    A team's row may be missing or duplicated, and a team may be its own opponent.
    """
    league = rng.choice(LEAGUES)
    teams = [rng.choice(league), "GUEST" if rng.random() < 0.67 else rng.choice(league)]
    season = rng.choice(["2024", "2025"])
    date = rng.choice(DATES)
    time = rng.choice(TIMES)
    scores = [rng.choice([0, 7, 10, 21]) for _ in teams]
    offense_stats = [
        [rng.randrange(30), 300, 200, 100, rng.randrange(4)] for _ in teams
    ]
    rows = []
    for team_idx, opp_idx in ((0, 1), (1, 0)):
        stats = {name: rng.randrange(-40, 40) / 4 for name in STAT_COLUMNS}
        stats |= dict(
            zip(
                OFFENSE_COLUMNS + DEFENSE_COLUMNS,
                offense_stats[team_idx] + offense_stats[opp_idx],
                strict=True,
            )
        )
        stats |= {"team_score": scores[team_idx], "opponent_score": scores[opp_idx]}
        result = "W" if scores[team_idx] > scores[opp_idx] else "L"
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            row = {
                "team": teams[team_idx],
                "opponent": _maybe_edge_case(
                    rng,
                    TEAM_NAMES.get(teams[opp_idx], teams[opp_idx]),
                    EDGE_CASE_NAMES,
                    0.15,
                ),
                "season": _maybe_edge_case(rng, season, EDGE_CASE_SEASONS, 0.03),
                "week": _maybe_edge_case(
                    rng, str(DATES.index(date) + 1), EDGE_CASE_WEEKS
                ),
                "date": _maybe_edge_case(rng, date, EDGE_CASE_DATES),
                "time": _maybe_edge_case(rng, time, EDGE_CASE_TIMES),
                "result": _maybe_edge_case(rng, result, (None, "w", "T")),
                "record": WIN_LOSS_RECORDS[
                    offense_stats[team_idx][0] % len(WIN_LOSS_RECORDS)
                ],
                "home_away": _maybe_edge_case(
                    rng, "@" if team_idx else None, ("N", "N", "", " @"), 0.2
                ),
            }
            if rng.random() < 0.8:
                row |= {
                    name: _maybe_edge_case(rng, str(value), EDGE_CASE_NUMBERS, 0.03)
                    for name, value in stats.items()
                }
            rows.append(row)
    if rng.random() < 0.05:
        rows.append({"team": teams[0], "season": season, "opponent": "Bye Week"})
    return rows


def _generate_updates(rng: Random, match_records: list[Record]) -> list[Record]:
    """Generate score corrections, retracted stats, reschedules and new games.

    Some updates arrive late, share a timestamp or are delivered twice.
    """
    changes = (
        {},
        {"team_score": "35"},
        {"team_score": "3", "opponent_score": "3"},
        dict.fromkeys(STAT_COLUMNS),
        {"date": "December 14"},
        {"time": "TBD"},
    )
    update_records = [
        rng.choice(match_records[:150]) | rng.choice(changes) for _ in range(220)
    ]
    update_records += [record for _ in range(40) for record in _generate_game_rows(rng)]
    updates = []
    for update_id, record in enumerate(update_records):
        hours = 12 * rng.randrange(7)
        microseconds = rng.choice([0, 0, 1, 7e5])
        offset = timedelta(hours=hours, microseconds=microseconds)
        scraped_at = datetime(2025, 11, 1, 13, 30) + offset
        delay = timedelta(seconds=rng.choice([0, 3600, 3601, 900_000]))
        metadata = dict(
            update_id=update_id, scraped_at=scraped_at, received_at=scraped_at + delay
        )
        updates += [metadata | record] * rng.choice([1, 1, 1, 2])
    rng.shuffle(updates)
    return updates


def _generate_forecasts(rng: Random, match_records: list[Record]) -> list[Record]:
    invalid_values = (None, math.nan, math.inf, -math.inf)
    forecasts = []
    for forecast_id in range(500):
        record, date = rng.choice(match_records[:120]), rng.choice(DATES[1:7])
        season = rng.choice([2024, 2025])
        forecasts.append(
            {
                name: _maybe_edge_case(rng, rng.randrange(-2, 60) / 2, invalid_values)
                for name in PREDICTION_COLUMNS
            }
            | {name: record.get(name) for name in ("team", "opponent", "home_away")}
            | {
                "forecast_id": forecast_id,
                "run_at": rng.choice(FORECAST_RUN_TIMES),
                "season": season,
            }
            | {"week": _maybe_edge_case(rng, DATES.index(date), (None,))}
            | {"kickoff_at": datetime.strptime(f"{date} {season} 13", "%B %d %Y %H")}
        )
    return forecasts


def _generate_files(rng: Random, match_records: list[Record]) -> list[Record]:
    bodies = [
        None,
        "",
        "\N{BOM}",
        "\r\n\n",
        "week,Team Score\n",
        'week\n""\n\n \n7',
        "week\n1,2\n",
    ]
    header_by_column = {column: header for header, column in PAGE_HEADERS.items()}
    for _ in range(14):
        columns = [*rng.sample(MATCH_COLUMNS, rng.randrange(3, 27)), "week", "a, (b)"]
        buffer = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
        writer.writerow(
            [rng.choice([name, header_by_column.get(name, name)]) for name in columns]
        )
        for record in rng.sample(match_records, 8):
            cells = [record.get(name) for name in columns]
            writer.writerow(
                _maybe_edge_case(rng, cells, (cells[:2], [*cells, "surplus"], []), 0.3)
            )
        bodies.append(rng.choice(["", "\N{BOM}"]) + buffer.getvalue())
    return [
        {
            "file_id": file_id,
            "file_path": f"exports/{min(file_id, 18)}.csv",
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]


def _generate_pages(rng: Random, match_records: list[Record]) -> list[Record]:
    error_pages = (
        None,
        "",
        " \n",
        "<h1>Schedule &amp; Game Results</h1><table><tr><td>Busy</table>",
    )
    fetches = [
        ("no-slashes", "<p>"),
        ("https://bare.example", None),
        ("https://idle.example/", ""),
    ]
    for site in ("https://north.example", "https://south.example"):
        for season in (2020, 2024, 2025):
            codes = ["aaa", "bbb", "ccc", "guest", "aaa", "r&b"]
            hrefs = [f"/teams/{code}/{season}.htm" for code in codes]
            fetches.append(
                (f"{site}/years/{season}/index.htm", _render_standings_html(hrefs))
            )
            for href in hrefs:
                for _ in range(rng.choice([0, 1, 1, 2, 3])):
                    page = _render_schedule_html(
                        rng, rng.sample(match_records, rng.randrange(12))
                    )
                    fetches.append(
                        (site + href, _maybe_edge_case(rng, page, error_pages, 0.25))
                    )
    rng.shuffle(fetches)
    return [
        dict(
            page_id=page_id,
            url=url,
            html=html,
            fetched_at=datetime(2025, 10, rng.choice([1, 2])),
        )
        for page_id, (url, html) in enumerate(fetches)
    ]


def _render_standings_html(hrefs: list[str]) -> str:
    first, second, *remaining = map(escape, hrefs)
    remaining_rows = "".join(
        f"<tr><td><a title='a > b' href='{href}'>team</a>" for href in remaining
    )
    return (
        '<!-- <table class="stats_table"><a href="/teams/comment/2025.htm"></table> -->'
        '<script>"<table class=stats_table><a href=/teams/script/2025.htm>"</script>'
        '<table class="stats_tables"><tr><td><a href="/teams/decoy/2025.htm">decoy</a></table>'
        f'<TABLE CLASS="wide stats_table"><tr><td><A HREF={first}>one</A><td><a name="top">top</a>'
        f'<tr><td><a href="/Teams/case/2025.htm">case</a><a href="{second}">two</a></TABLE>'
        f"<table class=stats_table>{remaining_rows}</table>"
        '<table class="stats_table"><tr><td><a href="/teams/third/2025.htm">third</a></table>'
    )


def _render_schedule_html(rng: Random, match_records: list[Record]) -> str:
    if rng.random() < 0.7:
        columns = list(CELL_COLUMNS)
        group_spans = {
            "": 10,
            "Score": 2,
            "Offense": 5,
            "Defense": 5,
            "Expected Points": 3,
        }
        group_header = "".join(
            f'<th colspan="{span}">{text}</th>' for text, span in group_spans.items()
        )
        labels = [
            "" if name.endswith("level_1") else name.split("_")[-1]
            for name in PAGE_HEADERS
        ]
        header = f"<thead><tr>{group_header}<tr>{''.join(f'<th>{label}' for label in labels)}</thead>"
    else:
        columns = [*rng.sample(CELL_COLUMNS, 12), "week", "week"]
        header = "<TR>" + "".join(
            f"<TH>{name.replace('_', ' ').title()}</TH>" for name in columns
        )
    cell_templates = (
        "<td>&nbsp;{}<span style='DISPLAY : none'>hidden<b>too</b></span><!-- <td>note --></td>",
        '<td style="display:none">gone<td>{}',
        "<td colspan=2>{}</td>",
        "<TD ROWSPAN='2'><b>{}</b></TD>",
    )
    body = ""
    for record in match_records:
        row_columns = columns[: _maybe_edge_case(rng, len(columns), (3,))]
        cell_texts = [escape(record.get(name) or "") for name in row_columns]
        html_cells = [
            _maybe_edge_case(rng, "<td>{}", cell_templates, 0.02).format(text)
            for text in cell_texts
        ]
        body += "<tr>" + "".join(html_cells)
    return (
        '<table style="display:none"><caption>Schedule &amp; Game Results<tr><th>x<tr><td>y</table>'
        f"<table><caption>Schedule &#38; <b>Game</b> Results</caption>{header}{body}</table>"
    )
