"""Generate a synthetic league in which stronger teams and home teams score more.

Team strength varies by season. In the final season, it increases with the team number.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from formline.schemas import CELL_COLUMNS, STAT_COLUMNS
from formline.settings import CUTOFF, RESCORE_CUTOFF
from tests.support.tables import Record, make_match_record, update, write_table

TEAMS = [f"T{number:02d}" for number in range(24)]
SEASONS = (2023, 2024, 2025)
SITE = "https://league.example"


def write_league_tables(data_dir: Path) -> None:
    """Write a snapshot at the cutoff as match rows and pages, with later results as updates."""
    match_records, updates = [], []
    for kickoff, record in _generate_games():
        match_records.append(
            record
            if kickoff <= CUTOFF
            else record | dict.fromkeys([*STAT_COLUMNS, "result"])
        )
        if CUTOFF < kickoff <= RESCORE_CUTOFF:
            updates.append(update(len(updates), kickoff + timedelta(hours=9), record))
    match_records += [
        make_match_record("T00", "Bye Week", None),
        make_match_record("T01", None, "December 25", week="Friendly"),
        make_match_record("T02", "Strangers", "October 1", "7d", 3, week="Friendly"),
        match_records[-1],
    ]
    tables = {
        "team_names": [{"code": code, "name": f"Team {code}"} for code in TEAMS],
        "match_rows": [
            {"row_id": row_id} | record for row_id, record in enumerate(match_records)
        ],
        "match_updates": updates,
        "site_pages": site_pages(match_records),
        "match_files": [],
        "forecast_rows": [],
    }
    for name, records in tables.items():
        write_table(data_dir / f"{name}.parquet", name, records)


def site_pages(match_records: list[Record]) -> list[Record]:
    """Build the standings and schedule pages for the given match records."""
    schedules: dict[tuple[str, str], list[Record]] = {}
    for record in match_records:
        schedules.setdefault((record["season"], record["team"].lower()), []).append(
            record
        )
    html_by_path: dict[str, str] = {}
    for (season, team), games in schedules.items():
        standings_path = f"/years/{season}/index.htm"
        schedule_path = f"/teams/{team}/{season}.htm"
        html_by_path.setdefault(standings_path, "<table class=stats_table>")
        html_by_path[standings_path] += f"<tr><td><a href={schedule_path}>{team}</a>"
        html_by_path[schedule_path] = render_schedule_page(games)
    return [
        {"page_id": page_id, "url": SITE + path, "fetched_at": CUTOFF, "html": html}
        for page_id, (path, html) in enumerate(html_by_path.items())
    ]


def render_schedule_page(match_records: list[Record]) -> str:
    """Render a schedule page with a single header row of match column names."""
    header = "".join(f"<th>{name}" for name in CELL_COLUMNS)
    rows = [
        "".join(f"<td>{record.get(name) or ''}" for name in CELL_COLUMNS)
        for record in match_records
    ]
    return "<table><caption>Schedule &amp; Game Results</caption><tr>" + "<tr>".join(
        [header, *rows]
    )


def _generate_games() -> Iterator[tuple[datetime, Record]]:
    rng = Random(7)
    for season in SEASONS:
        weakest_first = (
            TEAMS if season == SEASONS[-1] else rng.sample(TEAMS, len(TEAMS))
        )
        for week in range(18):
            kickoff = datetime(season, 9, 7, 13) + timedelta(weeks=week)
            shuffled_teams = rng.sample(TEAMS, len(TEAMS))
            for home, away in zip(
                shuffled_teams[::2], shuffled_teams[1::2], strict=True
            ):
                points = {
                    t: weakest_first.index(t) + rng.randrange(8) for t in (home, away)
                }
                points[home] += 2
                for team, opponent in ((home, away), (away, home)):
                    date = f"{kickoff:%B} {kickoff.day}"
                    record = make_match_record(
                        team, f"Team {opponent}", date, points[team], points[opponent]
                    )
                    record |= {
                        name: str(rng.randrange(100)) for name in STAT_COLUMNS[2:-1]
                    }
                    record |= {"season": str(season), "week": str(week + 1)}
                    record["result"] = "W" if points[team] > points[opponent] else "L"
                    yield kickoff, record | {"home_away": "@" if team == away else None}
