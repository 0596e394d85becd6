"""Plain Python reference implementation of the Spark ingest jobs, using standard library parsers."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from html.parser import HTMLParser
from itertools import pairwise, takewhile
from xml.etree.ElementTree import Element, SubElement
from zoneinfo import ZoneInfo

from formline.functions.text import MISSING_TOKENS
from formline.schemas import CELL_COLUMNS, MATCH_COLUMNS, PAGE_HEADERS, SCORE_COLUMNS
from formline.settings import CUTOFF
from tests.support.tables import Record, read_records

_WHITESPACE = " \t\n\v\f\r"
_CELL_TAGS = {"td", "th"}
_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_IMPLIED_END_TAGS = (
    dict.fromkeys(_CELL_TAGS, _CELL_TAGS)
    | {"tr": _CELL_TAGS | {"tr", "caption"}}
    | dict.fromkeys(_SECTION_TAGS, _CELL_TAGS | _SECTION_TAGS | {"tr", "caption"})
)


class _HtmlTreeParser(HTMLParser):
    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.root = Element("page")
        self.open = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while self.open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.open.pop()
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "meta", "img", "col"):
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        SubElement(self.open[-1], "text").text = data


def parse_number(text: str | None) -> float | None:
    """Parse text as a finite decimal number, or return None if it is invalid."""
    text = (text or "").strip(_WHITESPACE)
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def is_played(cells: Record) -> bool:
    """Return whether both scores parse as numbers."""
    return all(parse_number(cells[name]) is not None for name in SCORE_COLUMNS)


def normalise_header(header: str) -> str:
    """Lowercase a header, replace spaces with underscores and remove parentheses."""
    return re.sub("[()]", "", "_".join(header.lower().split(" ")))


def column_name(header: str) -> str:
    """Map a source header to its match column name."""
    renames = {normalise_header(name): column for name, column in PAGE_HEADERS.items()}
    return renames.get(normalise_header(header), normalise_header(header))


def parse_schedule(html: str | None) -> tuple[list[str], list[list[str]]]:
    """Return the header and body rows of a page's schedule table."""
    root = _HtmlTreeParser(html).root
    for parent in list(root.iter()):
        styles = {
            child: child.get("style", "").replace(" ", "").lower() for child in parent
        }
        parent[:] = [
            child for child, style in styles.items() if "display:none" not in style
        ]
    for table in root.iter("table"):
        if "Schedule & Game Results" in "".join(table.itertext()):
            rows = list(table.iter("tr"))
            leading_header_rows = list(
                takewhile(lambda row: row.find("td") is None, rows)
            )
            header_depth = len(table.findall("thead/tr") or leading_header_rows)
            grid = _expand_cell_spans(rows)
            levels = zip(*grid[:header_depth], strict=True)
            return [_header_name(i, labels) for i, labels in enumerate(levels)], grid[
                header_depth:
            ]
    return [], []


def _expand_cell_spans(rows: list[Element]) -> list[list[str]]:
    grid: dict[tuple[int, int], str] = {}
    for row_idx, row in enumerate(rows):
        col_idx = 0
        for cell in (child for child in row if child.tag in _CELL_TAGS):
            while (row_idx, col_idx) in grid:
                col_idx += 1
            for row_offset in range(int(cell.get("rowspan", 1))):
                for col_offset in range(int(cell.get("colspan", 1))):
                    grid[row_idx + row_offset, col_idx + col_offset] = " ".join(
                        "".join(cell.itertext()).split()
                    )
    width = 1 + max(col_idx for _, col_idx in grid)
    return [
        [grid.get((row_idx, col_idx), "") for col_idx in range(width)]
        for row_idx in range(len(rows))
    ]


def _header_name(position: int, levels: tuple[str, ...]) -> str:
    if len(levels) == 1:
        return (levels[0] or f"Unnamed: {position}").strip("_")
    labels = [
        text or f"Unnamed: {position}_level_{level}"
        for level, text in enumerate(levels)
    ]
    return "_".join(labels).strip("_")


def _select_cells_by_name(
    header: list[str], cells: list[str], columns: Iterable[str]
) -> Record:
    by_name = dict(reversed(list(zip(map(column_name, header), cells, strict=False))))
    return {
        name: None if by_name.get(name, "") in MISSING_TOKENS else by_name[name]
        for name in columns
    }


def _parse_match_cells(html: str | None) -> Iterator[Record]:
    header, rows = parse_schedule(html)
    for row in rows:
        cells = _select_cells_by_name(header, row, CELL_COLUMNS)
        without_commas = {
            name: text.replace(",", "") for name, text in cells.items() if text
        }
        yield cells | {
            name: text
            for name, text in without_commas.items()
            if parse_number(text) is not None
        }


def _read_fetches_by_url(data_dir: str) -> dict[str, list[Record]]:
    """Group page fetches by URL, oldest first."""
    by_url: dict[str, list[Record]] = {}
    pages = read_records(data_dir, "site_pages")
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        by_url.setdefault(page["url"], []).append(page)
    return by_url


def _has_schedule_rows(page: Record) -> bool:
    return bool(parse_schedule(page["html"])[1])


def team_links(data_dir: str) -> Iterator[tuple]:
    for url, fetches in _read_fetches_by_url(data_dir).items():
        if standings_match := re.fullmatch(
            r"([^/]*/[^/]*/[^/]*)/years/(202[1-5])/index\.htm", url
        ):
            site = standings_match[1]
            season = int(standings_match[2])
            tables = _HtmlTreeParser(fetches[-1]["html"]).root.iter("table")
            stats_tables = [
                table
                for table in tables
                if "stats_table" in table.get("class", "").split()
            ]
            links = [
                (table_idx, anchor.get("href"))
                for table_idx, table in enumerate(stats_tables[:2])
                for anchor in table.iter("a")
                if "/teams/" in anchor.get("href", "")
            ]
            for link_pos, (table_idx, href) in enumerate(links):
                *_, code, _ = (site + href).split("/")
                yield site, season, link_pos, table_idx, href, site + href, code.upper()


def schedule_tables(data_dir: str) -> Iterator[tuple]:
    for page in read_records(data_dir, "site_pages"):
        header, rows = parse_schedule(page["html"])
        for row_idx, cells in enumerate(rows):
            yield page["page_id"], row_idx, header, cells


def schedule_headers(data_dir: str) -> Iterator[tuple]:
    page_headers = {
        (page_id, name)
        for page_id, _, header, _ in schedule_tables(data_dir)
        for name in header
    }
    for name, page_count in Counter(name for _, name in page_headers).items():
        yield name, normalise_header(name), column_name(name), column_name(
            name
        ) in CELL_COLUMNS, page_count


def rejected_pages(data_dir: str) -> Iterator[tuple]:
    by_url = _read_fetches_by_url(data_dir)
    for site, season, link_pos, _, _, url, team in team_links(data_dir):
        link = (site, season, link_pos, url, team)
        if url not in by_url:
            yield *link, "not_stored", None, False
        elif not _has_schedule_rows(latest_page := by_url[url][-1]):
            reason = (
                "no_table"
                if (latest_page["html"] or "").strip(_WHITESPACE)
                else "empty"
            )
            yield *link, reason, latest_page["page_id"], any(
                map(_has_schedule_rows, by_url[url])
            )


def ingest_matches(data_dir: str) -> Iterator[tuple]:
    by_url, row_id = _read_fetches_by_url(data_dir), 0
    links = sorted(team_links(data_dir), key=lambda link: (link[0], -link[1], link[2]))
    for site, season, link_pos, _, _, url, team in links:
        html = by_url[url][-1]["html"] if url in by_url else None
        for row_idx, cells in enumerate(_parse_match_cells(html)):
            row_id += 1
            yield row_id, site, link_pos, row_idx, *cells.values(), team, season


def _iter_schedule_fetches(
    data_dir: str,
) -> Iterator[tuple[re.Match, list[Record], list[Record]]]:
    for url, fetches in _read_fetches_by_url(data_dir).items():
        if url_match := re.fullmatch(
            r".*/teams/([^/]+)/([0-9]{4})\.htm", url, re.DOTALL
        ):
            yield url_match, fetches, list(filter(_has_schedule_rows, fetches))


def ingest_new_pages(data_dir: str) -> Iterator[tuple]:
    for url_match, fetches, valid_fetches in _iter_schedule_fetches(data_dir):
        rows = (
            list(_parse_match_cells(valid_fetches[-1]["html"])) if valid_fetches else []
        )
        summary = (
            valid_fetches[-1]["page_id"] if valid_fetches else None,
            len(rows),
            sum(map(is_played, rows)),
        )
        yield url_match[0], len(fetches), len(fetches) - len(valid_fetches), *summary


def stream_ingest_pages(data_dir: str) -> Iterator[tuple]:
    for url_match, _, valid_fetches in _iter_schedule_fetches(data_dir):
        for page in valid_fetches[-1:]:
            team_season = (url_match[1].upper(), int(url_match[2]))
            for row_idx, cells in enumerate(_parse_match_cells(page["html"])):
                yield url_match[0], row_idx, page[
                    "page_id"
                ], *cells.values(), *team_season


def _parse_kickoff(cells: Record, season: int) -> datetime | None:
    date = (cells["date"] or "").strip(_WHITESPACE)
    time = (cells["time"] or "").replace("ET", "").strip(_WHITESPACE)
    year = season + date.startswith(("January", "February"))
    try:
        return datetime.strptime(f"{date} {year} {time}", "%B %d %Y %I:%M%p")
    except ValueError:
        return None


def stale_schedules(data_dir: str) -> Iterator[tuple]:
    latest_valid = [
        (url_match, valid[-1])
        for url_match, _, valid in _iter_schedule_fetches(data_dir)
        if valid
    ]
    for url_match, page in latest_valid:
        fetched_local = (
            page["fetched_at"]
            .replace(tzinfo=UTC)
            .astimezone(ZoneInfo("America/New_York"))
        )
        unplayed = [
            cells for cells in _parse_match_cells(page["html"]) if not is_played(cells)
        ]
        overdue_kickoffs = [
            kickoff
            for kickoff in (
                _parse_kickoff(cells, int(url_match[2])) for cells in unplayed
            )
            if kickoff
            and fetched_local.replace(tzinfo=None)
            < kickoff + timedelta(hours=4)
            <= CUTOFF
        ]
        if overdue_kickoffs:
            yield url_match[0], page["page_id"], page["fetched_at"], len(
                overdue_kickoffs
            ), min(overdue_kickoffs)


def page_changes(data_dir: str) -> Iterator[tuple]:
    def index_rows_by_key(page: Record) -> dict[tuple, Record]:
        return {
            (cells["week"], cells["opponent"]): cells
            for cells in _parse_match_cells(page["html"])
        }

    for url_match, _, valid_fetches in _iter_schedule_fetches(data_dir):
        for previous_page, page in pairwise(valid_fetches):
            previous_rows = index_rows_by_key(previous_page)
            team_season = (url_match[1].upper(), url_match[2])
            for key, cells in index_rows_by_key(page).items():
                if previous_rows.get(key) != cells:
                    change_type = "changed" if key in previous_rows else "added"
                    yield page["page_id"], page[
                        "fetched_at"
                    ], change_type, *cells.values(), *team_season


def _parse_current_files(
    data_dir: str,
) -> Iterator[tuple[int, list[str], dict[int, list[str]]]]:
    """Yield (file ID, header, accepted records by index) for the latest upload of each path.

    Files without a header are skipped.
    """
    uploads = sorted(
        read_records(data_dir, "match_files"), key=lambda file: file["file_id"]
    )
    for file in {file["file_path"]: file for file in uploads}.values():
        buffer = io.StringIO((file["body"] or "").removeprefix("\N{BOM}"), newline="")
        if rows := [row for row in csv.reader(buffer) if row]:
            header, *records = rows
            accepted = {
                i: row for i, row in enumerate(records) if len(row) <= len(header)
            }
            yield file["file_id"], header, accepted


def load_match_files(data_dir: str) -> Iterator[tuple]:
    for file_id, header, records in _parse_current_files(data_dir):
        for record_idx, fields in records.items():
            yield file_id, record_idx, *_select_cells_by_name(
                header, fields, MATCH_COLUMNS
            ).values()


def infer_file_schemas(data_dir: str) -> Iterator[tuple]:
    for file_id, header, records in _parse_current_files(data_dir):
        for position, name in enumerate(header):
            fields = [
                record[position]
                for record in records.values()
                if position < len(record)
            ]
            values = [
                text.strip(_WHITESPACE) for text in fields if text not in MISSING_TOKENS
            ]
            null_count = len(records) - len(values)
            yield file_id, position, name, len(values), null_count, _narrowest_type(
                values, null_count
            )


def _narrowest_type(values: list[str], null_count: int) -> str:
    if not values:
        return "empty"
    if not null_count and all(
        re.fullmatch("[+-]?[0-9]{1,18}", text) for text in values
    ):
        return "integer"
    finite = [
        text for text in values if not re.fullmatch("[+-]?(inf|infinity)", text.lower())
    ]
    return (
        "double" if all(parse_number(text) is not None for text in finite) else "string"
    )


def stack_match_sources(data_dir: str) -> Iterator[tuple]:
    def to_records(rows: Iterable[tuple]) -> list[Record]:
        return [
            dict(zip(MATCH_COLUMNS, row[-len(MATCH_COLUMNS) :], strict=True))
            for row in rows
        ]

    sources = {
        "table": read_records(data_dir, "match_rows"),
        "files": to_records(load_match_files(data_dir)),
        "pages": to_records(ingest_matches(data_dir)),
    }
    groups: dict[tuple, list[Record]] = {}
    for source, rows in sources.items():
        for row in rows:
            year = parse_number(str(row["season"]))
            is_int32 = (
                year is not None and year.is_integer() and -(2**31) <= year < 2**31
            )
            groups.setdefault((source, int(year) if is_int32 else None), []).append(row)
    for key, rows in groups.items():
        teams = {row["team"] for row in rows} - {None}
        yield *key, len(rows), sum(map(is_played, rows)), len(teams)
