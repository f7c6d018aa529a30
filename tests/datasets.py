"""Small synthetic datasets for the tests, including malformed lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from fairtally.sources.tables import SCHEMAS
from tests.support import LONG_MAX, LONG_MIN, make_arrow_table

# Three minutes before the daylight saving time gap in the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 57)
LABELS = (
    ["A"] * 12
    + ["B"] * 5
    + ["a", " A", "B ", "\N{GREEK CAPITAL LETTER ALPHA}", "", None]
)
HASH_PAIRS = [
    (40, 8190, 8190),
    (3, 1, 0),
    (7, 4099, 17),
    (12, 77, 5000),
    (5, 2048, 1),
    (41, 9, 9),
]

BAD_ITEM_LINES = [None, "", " 7", "7 ", "7\n", "7.0", "0x7", "-", "+-7"]
BAD_ITEM_LINES += [
    str(LONG_MAX + 1),
    str(LONG_MIN - 1),
    "9" * 3000,
    "\N{FULLWIDTH DIGIT SEVEN}",
]
BAD_POINT_LINES = [
    None,
    "",
    "A",
    ",A",
    "x1,x2,x3,x4,label",
    "1;2;3;4;A",
    "1,2,3,4,",
    "1,,3,4,A",
]
BAD_POINT_LINES += [
    '"1",2,3,4,A',
    "NaN,2,3,4,A",
    "1e999,2,3,4,A",
    "1d,2,3,4,A",
    "\t1,2,3,4,A",
]


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables[name], schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build tables with ties, duplicates, nulls, hot keys, extremes and conflicting sort orders."""
    rng = random.Random(seed)
    tables = {
        "hash_pairs": HASH_PAIRS,
        **_make_item_tables(rng),
        **_make_point_tables(rng),
        **_make_pickup_and_depot_tables(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_tables_without_valid_rows() -> dict[str, list[tuple]]:
    """Build a dataset whose large tables contain no valid rows."""
    return make_edge_case_tables() | {
        "item_arrivals": [(1, 0, 1, START_TIME, None)],
        "item_lines": [(1, 0, None), (2, 0, "seven")],
        "labelled_points": [(1, 0, [1.0], "A")],
        "point_lines": [],
        "upload_lines": [(1, "blank.csv", "")],
        "embeddings": [],
        "pickups": [(1, 0, START_TIME, nan, 1.0, "A")],
    }


def make_tables_without_centers() -> dict[str, list[tuple]]:
    """Build a dataset that has points but no valid candidate centers."""
    tables = make_edge_case_tables()
    unlabelled_tables = ("labelled_points", "pickups", "embeddings")
    return tables | {
        **{
            name: [(*row[:-1], None) for row in tables[name]]
            for name in unlabelled_tables
        },
        "point_lines": [(1, "only.csv", "1,2,3,4,C")],
        "proposed_centers": [(1, 1, None, "A")],
        "depots": [(1, None, 2.0, "A")],
    }


def _ids(rng: random.Random, count: int) -> list[int]:
    return [LONG_MIN, LONG_MAX, *rng.sample(range(-9000, 9000), count - 2)]


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 2)


def _make_item_tables(rng: random.Random) -> dict[str, list[tuple]]:
    batches = [LONG_MIN, -3, -1, 0, 1, 2, 9, 10, 11, 950, 2**40, LONG_MAX]

    def random_item():
        edge_cases = [0, -1, 5 + 8191, 5 - 8191, LONG_MIN, LONG_MAX, LONG_MAX - 1, None]
        return rng.choice(
            [5, 5, rng.choice(edge_cases), rng.randrange(30), rng.randrange(-999, 999)]
        )

    def random_time():
        seconds = rng.choice(
            [0, 60, 59.999999, rng.uniform(0, 240), rng.uniform(360, 480), 600]
        )
        edge_cases = [None, datetime(1969, 1, 1, 0, 0, 5)]
        return rng.choice([START_TIME + timedelta(seconds=seconds)] * 20 + edge_cases)

    def random_line():
        valid_lines = [str(random_item() or 0)] * 6 + ["+5", "0" * 300 + "5", "-0"]
        return rng.choice([*valid_lines, rng.choice(BAD_ITEM_LINES)])

    ports = [1] * 5 + [2, 2, -3]
    lines = [(seq, rng.choice(batches), random_line()) for seq in _ids(rng, 3000)]
    arrivals = [
        (seq, rng.choice(batches), rng.choice(ports), random_time(), random_item())
        for seq in _ids(rng, 4000)
    ]
    arrivals += [
        (9001, 4, 8, random_time(), 123_456),
        (9002, 5, 9, random_time(), None),
    ]
    runs = [
        (1000, 0.02, 0.01, 0.1, 2, 40, 1),
        (100, 0.29, 0.1, 0.5, 6, 3, 1),
        (1, 0.07, 0.03, 0.1, 1, 10_000, 2),
        (10**12, 0.5, 0.1, 0.1, 3, 64, -3),
        (50, 0.1, 0.05, 0.1, 3, 64, None),
        (50, 0.1, 0.05, 0.1, 3, 64, 77),
        (50, nan, 0.05, 0.1, 3, 64, 1),
        (50, 0.1, 0.1, None, 3, 64, 1),
        (0, 0.1, 0.05, 1.0, 3, 64, 1),
        (50, 0.1, 0.05, 0.1, 7, 64, 1),
        (50, 0.1, 0.05, 0.1, 2 * 10**9, 64, 1),
        (50, 0.1, 0.05, 0.1, 3, 0, 1),
        (LONG_MAX, 0.1, 0.05, 0.1, 1, 2**31 - 1, 2),
    ]
    return {
        "item_arrivals": _add_duplicates(rng, arrivals),
        "item_lines": _add_duplicates(rng, lines),
        "item_probes": [
            (probe_id, random_item(), random_time(), random_time())
            for probe_id in _ids(rng, 200)
        ],
        "stream_runs": [(run_id, *run) for run_id, run in enumerate(runs)],
    }


def _make_point_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_vector(dim):
        coords = [float(rng.randrange(3) * rng.choice([1, 1, 40])) for _ in range(3)]
        valid = coords + [0.5] * (dim - 3)
        invalid = [
            None,
            [],
            valid[1:],
            *([bad, *valid[1:]] for bad in (None, nan, inf, -inf)),
        ]
        return valid if rng.random() < 0.93 else rng.choice(invalid)

    def random_line(dim):
        literals = [
            "0",
            "-0",
            "1",
            "1.0",
            "+1.",
            " 1 ",
            ".5",
            "5E-1",
            "-30",
            "0." + "3" * 400,
        ]
        label = rng.choice(LABELS) or "C"
        well_formed = [
            ",".join([*rng.choices(literals, k=k), label]) for k in (dim, dim + 1)
        ]
        return rng.choice(
            [well_formed[0]] * 12 + [well_formed[1], rng.choice(BAD_POINT_LINES)]
        )

    files = [("big/one d.csv", 1)] * 3 + [("plan é.csv", 2), ("wide.csv", 40)]
    uploads = [
        (i, name, random_line(dim))
        for i in _ids(rng, 400)
        for name, dim in [rng.choice(files)]
    ]
    edge_cases = [
        ("tied.csv", "1,2,A"),
        ("tied.csv", "3,B"),
        ("bad.csv", None),
        ("other.csv", "1,C"),
    ]
    batches = [-2, 0, 0, 3, 4, 50]
    proposals = [
        (i, rng.randrange(4), random_vector(8), rng.choice(LABELS))
        for i in _ids(rng, 24)
    ]
    return {
        "labelled_points": [
            *(
                (i, rng.choice(batches), random_vector(8), rng.choice(LABELS))
                for i in _ids(rng, 900)
            ),
            (9001, -9, [1.0] * 8, None),
            (9002, 7, [2.0] * 8, "C"),
        ],
        "proposed_centers": [*proposals, (9001, 9, None, "A")],
        "embeddings": [
            (i, random_vector(64), rng.choice([0, 0, -1, None, i % 45]))
            for i in _ids(rng, 200)
        ],
        "point_lines": [(i, f"part-{i % 3}", random_line(4)) for i in _ids(rng, 900)],
        "upload_lines": uploads
        + [(9001 + i, *row) for i, row in enumerate(edge_cases)],
    }


def _make_pickup_and_depot_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_coordinate():
        cell_boundary = rng.randrange(-6, 6) / 200
        valid = rng.choice([0.005, 0.005, -0.0, cell_boundary, rng.randrange(99) / 100])
        return (
            valid
            if rng.random() < 0.96
            else rng.choice([None, nan, inf, -inf, 90.0, 181.0])
        )

    def random_time():
        timestamp = START_TIME + timedelta(
            days=rng.choice([0, 0, 1, 2, 4, 5]), hours=rng.randrange(20)
        )
        return timestamp if rng.random() < 0.95 else None

    pickups = [
        (
            i,
            rng.randrange(9),
            random_time(),
            random_coordinate(),
            random_coordinate(),
            rng.choice(LABELS),
        )
        for i in _ids(rng, 1300)
    ]
    pickups.append((9001, 0, START_TIME + timedelta(days=6), 0.5, 0.5, "C"))
    return {
        "pickups": _add_duplicates(rng, pickups),
        "depots": [
            (i, random_coordinate(), random_coordinate(), rng.choice(LABELS))
            for i in _ids(rng, 12)
        ],
    }
