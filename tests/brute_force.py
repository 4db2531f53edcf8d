"""Naive Python reference implementations for results that cannot be expressed in SQL."""

import csv
import re
from collections import defaultdict
from datetime import date
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser

import numpy as np
import regex

from matchform.schemas import CORE_HEADERS, COUNT_COLUMNS


def strip(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def group_rows(rows: list[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def try_make_date(year, month, day) -> date | None:
    try:
        return date(int(year), int(month), int(day))
    except (TypeError, ValueError):
        return None


def parse_csv_lines(content: bytes | None) -> list[list[str]]:
    content = content or b""
    text = content.decode(
        "utf-8-sig" if content.startswith(b"\xef\xbb\xbf") else "cp1252"
    )
    return [next(csv.reader([line])) for line in re.split("\r?\n", text)]


def parse_field(name: str, text: str):
    if name == "match_date":
        parts = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d\d|\d{4})", text, re.ASCII)
        return parts and try_make_date(("20" + parts[3])[-4:], parts[2], parts[1])
    if name in COUNT_COLUMNS:
        is_int32 = (
            re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
            and -(2**31) <= int(text) < 2**31
        )
        return int(text) if is_int32 else None
    return text or None


def file_matches(files: list[dict], max_columns: int | None = None) -> list[dict]:
    matches = []
    for file in files:
        header, *lines = parse_csv_lines(file["csv_bytes"])
        metadata = {name: file[name] for name in ("file_id", "season", "file_div")}
        for line_no, fields in enumerate(lines, 2):
            record = dict(zip(header[:max_columns], fields))
            values = {
                name: parse_field(name, record.get(h, ""))
                for h, name in CORE_HEADERS.items()
            }
            if fields:
                matches.append({**metadata, "line_no": line_no, **values})
    return matches


def download_histories(files: list[dict]) -> list[list[dict]]:
    sorted_files = sorted(files, key=lambda file: (file["fetched_at"], file["file_id"]))
    return list(group_rows(sorted_files, "season", "file_div").values())


def get_latest_files(files: list[dict]) -> list[dict]:
    return [downloads[-1] for downloads in download_histories(files)]


class TableRowParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows, self.inside = [], set()

    def handle_starttag(self, tag, attrs):
        self.inside.add(tag)
        if {"tbody", "tr"} <= self.inside:
            if tag == "tr":
                self.rows.append({"has_th": False, "row_text": "", "cells": []})
            self.rows[-1]["has_th"] |= tag == "th"
            self.rows[-1]["cells"] += [""] * (tag == "td")

    def handle_endtag(self, tag):
        self.inside.discard(tag)

    def handle_data(self, data):
        if {"tbody", "tr"} <= self.inside and not {"script", "style"} & self.inside:
            self.rows[-1]["row_text"] += data
            if "td" in self.inside:
                self.rows[-1]["cells"][-1] += data


def parse_page_rows(page: dict) -> list[dict]:
    parser = TableRowParser()
    parser.feed(page["html"] or "")
    return [
        {"page_id": page["page_id"], "row_no": i, **row}
        for i, row in enumerate(parser.rows, 1)
    ]


def parse_header_dates(header: str, today: date) -> dict:
    def make_season_date(day, month):
        return month and try_make_date(
            today.year - (int(month[0]) >= 8), month[0], day and day[0]
        )

    day = re.search("[0-9]{1,2}", header)
    month = re.search(r"[0-9]{1,2}\Z", header)
    date_text = strip(re.sub("Mon|Tues?|Weds?|Thu(rs?)?|Fri|Sat|Sun", "", header))
    fixed_width_parts = [
        re.fullmatch("[0-9]+", strip(part)) for part in (date_text[:2], date_text[3:])
    ]
    candidates = [
        month and try_make_date(today.year + offset, month[0], day[0])
        for offset in (1, 0, -1)
    ]
    return {
        "match_date": make_season_date(day, month),
        "fixed_width_date": make_season_date(*fixed_width_parts),
        "nearest_date": min(
            filter(None, candidates), key=lambda d: abs(d - today), default=None
        ),
    }


def parse_fixture_pages(pages: list[dict], leagues: list[dict]) -> list[dict]:
    """Return every page row with its forward-filled headers, dates and any rejection reason."""
    tracked_leagues = {row["league"] for row in leagues}
    parsed_rows = []
    for page in pages:
        header, league = "", None
        for row in parse_page_rows(page):
            is_date = row["has_th"] and bool(
                regex.match(r"[\p{L}\p{N}_]", row["row_text"])
            )
            if is_date:
                header = strip(row["row_text"])
            elif row["has_th"]:
                league = strip(row["row_text"])
            matchup, kick_off, *_ = row["cells"] + ["", ""]
            home, away, *_ = matchup.split(" v ") + [""]
            rejection_flags = {
                "too_few_cells": len(row["cells"]) < 2,
                "no_separator": " v " not in matchup,
                "empty_home": not home,
                "no_league": league is None,
                "unlisted_league": league not in tracked_leagues,
            }
            row |= parse_header_dates(header, page["fetched_at"].date())
            row |= {
                "is_date": is_date,
                "header": header,
                "league": league,
                "kick_off": kick_off,
            }
            row |= {"home_team": strip(home), "away_team": strip(away)}
            row |= {"reason": next(filter(rejection_flags.get, rejection_flags), None)}
            parsed_rows.append({**row, "fetched_at": page["fetched_at"]})
    return parsed_rows


def similarity_ratio(one: str, other: str) -> int:
    lcs_lengths = [0] * (len(other) + 1)
    for char in one:
        previous = lcs_lengths[:]
        for i, other_char in enumerate(other):
            lcs_lengths[i + 1] = (
                previous[i] + 1
                if char == other_char
                else max(previous[i + 1], lcs_lengths[i])
            )
    return round(Fraction(200 * lcs_lengths[-1], len(one) + len(other)))


@cache
def similarity(one: str, other: str) -> int:
    a, b = (
        set(
            regex.sub(r"[^\p{L}\p{N}_]", " ", re.sub("[\x80-\xff]", "", name))
            .lower()
            .split()
        )
        for name in (one, other)
    )
    if not a or not b:
        return 0
    shared, first, second = (
        " ".join(sorted(a & b) + sorted(rest)) for rest in ([], a - b, b - a)
    )
    return max(
        similarity_ratio(shared, first),
        similarity_ratio(shared, second),
        similarity_ratio(first, second),
    )


def rank_candidates(name: str, candidates) -> list[tuple[str, int]]:
    scored = [(candidate, similarity(name, candidate)) for candidate in candidates]
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))


def elo_ratings(matches: list[dict]) -> dict[str, float]:
    ratings = defaultdict(lambda: 1500.0)
    for _, daily_matches in sorted(group_rows(matches, "match_date").items()):
        prior_ratings = ratings.copy()
        for match in daily_matches:
            home = match["home_team"]
            away = match["away_team"]
            expected = 1 / (
                1 + 10 ** ((prior_ratings[away] - prior_ratings[home]) / 400)
            )
            delta = 20 * ("ADH".index(match["ftr"]) / 2 - expected)
            ratings[home] += delta
            ratings[away] -= delta
    return ratings


def colley_ratings(matches: list[dict]) -> dict[str, float]:
    teams = sorted(
        {match[side] for match in matches for side in ("home_team", "away_team")}
    )
    matrix = 2 * np.eye(len(teams))
    rhs = np.ones(len(teams))
    for match in matches:
        incidence = np.array(
            [(t == match["home_team"]) - (t == match["away_team"]) for t in teams]
        )
        matrix += np.outer(incidence, incidence)
        rhs += incidence * ("ADH".index(match["ftr"]) - 1) / 2
    return dict(zip(teams, np.linalg.solve(matrix, rhs).tolist()))
