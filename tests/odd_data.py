"""Generate a small edge-case dataset with many nulls, duplicates, ties, hot keys and unusual strings.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import LOG_KEYS, at, make_event, make_song

# The last two values sort in opposite orders as UTF-8 bytes and as UTF-16 code units.
ARTISTS = ["Band", "band ", "Café", "Café", "", " ", "Ａ", "\U0001f3b5"]
TITLES = [
    "Tune",
    "tune",
    "Tune ",
    "Tu\tne",
    "Tunes",
    "",
    "é" * 51,
    "x" * 100,
    "x" * 101,
]
PAGES = ["NextSong"] * 12 + [
    "nextsong",
    "Home",
    "Advert",
    "Plans",
    "Checkout",
    "Subscribe",
    "",
]
AGENTS = [
    '"App/1 (Phone; OS 1)"',
    "App/2 (Car)",
    "/1 ()",
    "Bare",
    "A (b/c",
    "x) y/1 (z;",
    "",
]
# A year boundary, a leap day, and the DST overlap and gap in New York.
BASE_TIMESTAMPS = [
    "2024-12-31 23:30",
    "2024-02-29 23:50",
    "2024-11-03 01:10",
    "2025-03-09 02:00",
]
GAP_SECONDS = [
    0,
    0,
    0.001,
    100,
    100,
    200,
    600,
    600.001,
    1800,
    1800.001,
    86400,
    7 * 86400,
]
LOAD_DATES = [
    date(2024, 11, 4),
    date(2024, 11, 30),
    date(2025, 1, 1),
    date(2025, 1, 20),
]


def generate_edge_case_tables(seed: int = 7, size: int = 600) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = _generate_events(rng, size)
    songs = _generate_songs(rng, size // 8)
    return {
        "log_events_staging": events,
        "songs_staging": songs,
        "log_lines": _generate_log_lines(rng, events[: size // 5]),
        "song_files": _generate_song_files(rng, songs),
        "orders": [
            {"o_orderdate": day} for day in (None, at("1969-12-31"), at("1996-12-31"))
        ],
    }


def _inject_nulls(rng: random.Random, row: dict, required: set[str]) -> dict:
    return {
        k: None if k not in required and rng.random() < 0.06 else v
        for k, v in row.items()
    }


def _generate_events(rng: random.Random, size: int) -> list[dict]:
    rows = []
    for _ in range(size):
        seconds = sum(rng.choice(GAP_SECONDS) for _ in range(rng.randint(0, 3)))
        session_id = rng.choice(
            [1, rng.randint(2, 40), rng.randint(2, 40), rng.randint(41, 400)]
        )
        row = make_event(
            artist=rng.choice(["Band", *ARTISTS]),
            song=rng.choice(["Tune", *TITLES]),
            first_name=rng.choice(["First", "", "É"]),
            last_name=rng.choice(["Last", "Later"]),
            gender=rng.choice(["F", "M", ""]),
            item_in_session=rng.choice([-1, 70_000, 2**31 - 1, *range(12)]),
            length=Decimal(rng.choice([0, -5, 100, 200, 201, 400, 90_000])),
            level=rng.choice(["free", "free", "paid", "paid", "Paid", ""]),
            location=rng.choice(["North", "north", ""]),
            page=rng.choice(PAGES),
            session_id=session_id,
            status=rng.choice([200, 200, 399, 400, 503]),
            ts=at(BASE_TIMESTAMPS[session_id % 4]) + timedelta(seconds=seconds),
            user_agent=rng.choice(AGENTS),
            user_id=rng.choice([2**40, -1, *[session_id % 30] * 6]),
            load_date=rng.choice(LOAD_DATES),
        )
        rows.append(_inject_nulls(rng, row, {"auth", "load_date"}))
    duplicates = [
        row | {"load_date": rng.choice(LOAD_DATES)}
        for row in rng.sample(rows, size // 10)
    ]
    valid_month_rows = [make_event(load_date=date(2024, 10, 31))] * (size // 5)
    return rows + duplicates + valid_month_rows


def _generate_songs(rng: random.Random, size: int) -> list[dict]:
    required = {
        "artist_id",
        "artist_name",
        "duration",
        "load_date",
        "num_songs",
        "title",
    }
    rows = []
    for _ in range(size):
        row = make_song(
            artist_id=f"AR{rng.randint(1, size)}",
            artist_latitude=Decimal(rng.choice([-3, 0, 10, -10, 59])),
            artist_longitude=Decimal(rng.choice([-171, 0, 9])),
            artist_location=rng.choice(["", "Hill", "ü" * 60]),
            artist_name=rng.choice([*ARTISTS[:3], *ARTISTS[4:], "y" * 101]),
            song_id=f"SO{rng.randint(1, size // 2)}",
            title=rng.choice(TITLES),
            duration=Decimal(rng.choice([99, 101, 199, 200, 201, 202])),
            year=rng.choice([0, -4, 1999, 2000]),
            load_date=rng.choice(LOAD_DATES),
        )
        rows.append(_inject_nulls(rng, row, required))
    invalid_song = make_song(artist_name="y" * 101, load_date=date(2024, 9, 1))
    return (
        rows + rng.sample(rows, size // 10) + [make_song(), make_song(), invalid_song]
    )


def _generate_log_lines(rng: random.Random, events: list[dict]) -> list[dict]:
    json_lines = []
    for row in events:
        record = dict(zip(LOG_KEYS, row.values()))
        record["ts"] = row["ts"] and (row["ts"] - at("1970-01-01")) // timedelta(
            milliseconds=1
        )
        record["length"] = rng.choice([None, "", 2.5, -2.5, "218.49", 200])
        record["userId"] = "" if row["user_id"] is None else str(row["user_id"])
        record["trial"] = rng.choice(
            [
                None,
                False,
                "text",
                {"name": 7, "page": "Home", "arms": [1, rng.choice([2, "x"])]},
            ]
        )
        json_lines.append(json.dumps(record))
    malformed = [
        '{"auth": "cut',
        "not json",
        '["auth"]',
        "{}",
        '{"auth": "A", "status": 1.5}',
        "  ",
    ]
    files = {
        "log_data/2025/02/a.json": (at("2025-02-28 23:59"), json_lines[::3]),
        "log_data/2025/02/late.json": (
            at("2025-04-01"),
            json_lines[1::3] + [json_lines[1], ""],
        ),
        "log_data/2025/03/b.json": (at("2025-03-01"), json_lines[2::3] + malformed),
        "log_data/2025/04/blank.json": (at("2025-04-02"), [""]),
        "loose.json": (at("2025-02-01"), malformed[:1]),
    }
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "arrived_at": arrived_at - timedelta(days=len(lines) - line_no),
            "line_text": text,
        }
        for path, (arrived_at, lines) in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_song_files(rng: random.Random, songs: list[dict]) -> list[dict]:
    bodies = {
        f"song_data/{'AB'[index % 2]}/{index % 3}/{index}.json": json.dumps(
            row | {"notes": {"text": '}{ \\" {'}},
            default=str,
            indent=rng.choice([None, 2]),
        )
        for index, row in enumerate(songs)
    }
    bodies |= {
        "song_data/B/0/cut.json": '{"title": "Tu',
        "song_data/B/0/clock.json": json.dumps(make_song(duration="3:41"), default=str),
        "song_data/B/1/untitled.json": json.dumps(make_song(title=None), default=str),
        "song_data/C/0/empty.json": "",
        "loose.json": json.dumps(make_song(), default=str),
    }
    return [
        {
            "file_path": path,
            "arrived_at": at("2025-02-01") + timedelta(hours=index),
            "body": body,
        }
        for index, (path, body) in enumerate(bodies.items())
    ]
