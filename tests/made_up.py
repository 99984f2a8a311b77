"""Small edge-case tables. All titles, lines and malformed records are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SECONDS_PER_DAY = 86_400
YEAR_2020 = 1_577_836_800
MAX_ID = 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")

_ID, _TEXT = pa.int64(), pa.string()
_RATING_SCHEMA = {
    "user_id": _ID,
    "item_id": _ID,
    "rating": pa.float64(),
    "epoch_s": _ID,
}
SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "probe_ratings": _RATING_SCHEMA,
    "movies": {"item_id": _ID, "title": _TEXT, "genres": _TEXT},
    "rating_lines": {"line_no": _ID, "file_name": _TEXT, "line": _TEXT},
    "movie_lines": {"line_no": _ID, "line": _TEXT},
    "rating_feed": {
        "event_id": _ID,
        **_RATING_SCHEMA,
        "logged_at": pa.timestamp("us", "UTC"),
    },
    "score_requests": {
        "request_id": _ID,
        "user_id": _ID,
        "item_id": _ID,
        "epoch_s": _ID,
    },
}

MOVIES = [
    (1, "Harbour: Dawn (1995)", "Drama|War"),
    (2, "Harbour: Dawn (1995)", "War|Drama"),
    (3, "  HARBOUR: dawn (1995) ", "War "),
    (4, '"Quoted" Thing, The (1989)', "war"),
    (5, "2001: Twice (1968) (2004)", "|Comedy"),
    (6, "Wide Digits (２０１６)", ""),
    (7, "Long Run (1999-2003)", None),
    (8, None, "(no genres listed)"),
    (9, "", "IMAX"),
    (10, "   ", "Comedy|Comedy"),
    (11, "Café (2031)", "Comedy"),
    (12, "Café (2031)", "Comedy"),
    (13, "CAFÉ (2031)", "Comedy|"),
    (14, "Back\\slash (0007)", "Drama"),
    (15, "Never Rated (2001)", "Drama|Western"),
    (-3, "Harbour: Dawn (1995)", "Drama"),
    (MAX_ID, "Far End (2019)", "Western"),
]

INVALID_RATINGS = [
    (None, 1, 3.0, YEAR_2020),
    (1, None, 3.0, YEAR_2020),
    (1, 1, 3.0, None),
    *[(None, None, None, None)] * 2,
    *[
        (70, 1, value, YEAR_2020)
        for value in (None, NAN, NAN, INFINITY, 0.0, -1.0, 3.7, 5.5)
    ],
]

BAD_RATING_LINES = [
    "",
    "user::movie::stars::time",
    "1::2",
    "1::2::3",
    "1::2::3::",
    "::::::",
    "1,2,3,4",
    "1::2:::3::4",
    "1::2::3::4::extra::fields",
    " 007 :: -3 :: 03.50 :: -0 ",
    "\t1::2::3::4",
    "+1::2::3::4",
    '"1"::"2"::3::4',
    "1::2.0::3::4",
    "１::2::3::4",
    "1::2::3::4 ",
    f"{MAX_ID}::{-MAX_ID - 1}::5::{2**31 - 1}",
    f"{MAX_ID + 1}::2::3::4",
    *(
        f"1::2::{text}::4"
        for text in ("NA", "NaN", "3,5", "3.", ".5", "3e0", "3d", "3.7", "-1")
    ),
    *(
        f"1::2::3::{text}"
        for text in (2**31, -(2**31), "1577836800000", "2020-01-01", "#" * 3000)
    ),
]

MOVIE_LINES = [
    "1::Harbour: Dusk (1996)::Drama",
    "",
    "m2::Bad Id (2000)::Drama",
    "3\tTabs (2000)\tDrama",
    '4::"Quoted" Thing, The (1989)::war',
    " 5 :: Padded (1970) ::|Comedy",
    "6::Short",
    "7::::Drama",
    "8",
    "9::Two::Parts (2001)::Drama",
    "10::Empty Genres (2002)::",
    "11::Café (2031)::Comedy",
    "12::Café (2031)::Comedy",
    "40::Newcomer (2023)::Drama",
    "40::::Comedy",
    "1::Harbour: Noon (1997)::Drama|War",
]

FILE_NAMES = ["001", "_first.dat", "with space+plus%20.dat", "année=2020[a].dat"]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all seven tables with nulls, boundary values, a skewed user and many duplicates."""
    rng = random.Random(7)
    users = [*range(1, 31), -5, 2**40, MAX_ID]
    items = [item for item, *_ in MOVIES if item != 15] + [99, 2**35]

    def generate_ratings(
        count: int, span_s: int = 4 * 365 * SECONDS_PER_DAY
    ) -> list[tuple]:
        rows = []
        for _ in range(count):
            user, item = rng.choice(users), rng.choice(items)
            half_stars = min(10, max(1, user % 4 + item % 5 + rng.randint(-1, 5)))
            rows.append((user, item, half_stars / 2, YEAR_2020 + rng.randrange(span_s)))
        return rows

    hot_user_rows = [
        (1, rng.choice(items), rng.randint(1, 10) / 2, YEAR_2020 + 900 * n)
        for n in range(1500)
    ]
    boundary_rows = [
        (50, 1, 0.5, epoch_s)
        for epoch_s in (-(2**31), -1, 0, 43_199, 43_200, 2**31 - 1)
    ]
    session_rows = [
        (51, 1 + n % 2, 5.0, epoch_s)
        for n, epoch_s in enumerate((0, 0, 1800, 3600, 5401))
    ]
    isolated_rows = [
        (60, 60, 2.0, YEAR_2020),
        (61, 60, 4.5, YEAR_2020),
        (70, 2, 4.0, YEAR_2020),
    ]
    duplicates = [(1, 1, 4.0, YEAR_2020)] * 1200
    ratings = (
        generate_ratings(800)
        + hot_user_rows
        + boundary_rows
        + session_rows
        + isolated_rows
        + duplicates
        + INVALID_RATINGS
    )
    rng.shuffle(ratings)
    cold_start_rows = [
        (77, 1, 3.0, YEAR_2020),
        (2, 15, 3.0, YEAR_2020),
        (2, 77, 3.0, 0),
        (2, 1, 1.0, 10**9),
    ]

    delivered_rows = (
        generate_ratings(900) + hot_user_rows[:20] + [(1, 1, 2.0, YEAR_2020)] * 400
    )
    lines = ["::".join(map(str, row)) for row in delivered_rows] + BAD_RATING_LINES
    rng.shuffle(lines)

    events = (
        generate_ratings(300, 5 * SECONDS_PER_DAY)
        + hot_user_rows[:120]
        + boundary_rows
        + session_rows
        + cold_start_rows
        + INVALID_RATINGS
    )
    delays = [
        timedelta(0),
        timedelta(1),
        timedelta(1, microseconds=1),
        timedelta(hours=-1),
    ]
    feed = [
        (event_id, *row, datetime.fromtimestamp(row[3] or 0, UTC) + rng.choice(delays))
        for event_id, row in enumerate(events + events[:5], start=-3)
    ]
    feed += feed[:60] + feed[:1] * 150
    rng.shuffle(feed)
    lead_times_s = [-1, 0, 1, SECONDS_PER_DAY, SECONDS_PER_DAY + 1]
    requests = [
        (
            request_id,
            user,
            item,
            epoch_s and max(epoch_s - lead_times_s[request_id % 5], -(2**31)),
        )
        for request_id, (user, item, _, epoch_s) in enumerate(events + events[:40])
    ]
    return {
        "ratings": ratings,
        "probe_ratings": generate_ratings(150)
        + duplicates[:70]
        + cold_start_rows
        + INVALID_RATINGS,
        "movies": MOVIES,
        "rating_lines": [
            (line_no, FILE_NAMES[line_no % 4], line)
            for line_no, line in enumerate(lines)
        ],
        "movie_lines": list(enumerate(MOVIE_LINES))[::-1],
        "rating_feed": feed,
        "score_requests": requests,
    }


def create_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from rows using the schema of the named table."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write all seven tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        table = create_arrow_table(name, tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=1000)
    return str(output_dir)
