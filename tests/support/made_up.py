"""Synthetic test tables, including deliberately malformed lines and invalid vectors."""

from __future__ import annotations

import datetime as dt
import math
import random

START = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)
HOT_COLUMN = 3
HOT_ROW = 7

# Input line, expected status, and the parsed (row, col, rating) for well-formed lines.
EDGE_CASE_LINES = [
    ("\ufeff4,4,4", "bad_id", None),
    ("row,col,rating", "bad_id", None),
    ("1,2,3", "ok", (0, 1, 3.0)),
    ("1,2,3", "ok", (0, 1, 3.0)),
    ("1,2,0", "ok", (0, 1, 0.0)),
    ('"2","3","3.5"\r', "ok", (1, 2, 3.5)),
    ('\t+0000000000000000000005 , "06" ,-1.25,x,,', "ok", (4, 5, -1.25)),
    ("2,2,2," + "long, " * 2000, "ok", (1, 1, 2.0)),
    ("3,\r3,3", "ok", (2, 2, 3.0)),
    ("", "blank", None),
    (" \t\r", "blank", None),
    ("\N{NO-BREAK SPACE}", "short", None),
    ("1,2", "short", None),
    ("1;2;3", "short", None),
    (",,", "bad_id", None),
    ("0,1,5", "bad_id", None),
    ("-9223372036854775808,1,5", "bad_id", None),
    ("9223372036854775808,1,5", "bad_id", None),
    ("1.0,1,5", "bad_id", None),
    ("1,１２,5", "bad_id", None),
    ('"1,1,5', "bad_id", None),
    ('" 1",1,5', "bad_id", None),
    ('""1"",1,5', "bad_id", None),
    ("0,1,x", "bad_id", None),
    ("1,1,", "bad_rating", None),
    ("1,1,.5", "bad_rating", None),
    ("1,1,5.", "bad_rating", None),
    ("1,1,2e0", "bad_rating", None),
    ("1,1,4d", "bad_rating", None),
    ("1,1,NaN", "bad_rating", None),
]

BAD_VALUES = (None, math.nan, math.inf, -math.inf)
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 9,
    [1.0] * 11,
    *([value] + [0.5] * 9 for value in BAD_VALUES),
]


def hours_after_start(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def _generate_vector(rng: random.Random) -> list[float]:
    """Generate multiples of 1/32, which give exact dot products and include ties when rounded to four decimals."""
    return [rng.randint(-12, 28) / 32 for _ in range(10)]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    cells = [(rng.randrange(36), rng.randrange(22)) for _ in range(520)]
    cells += [(rng.randrange(45), HOT_COLUMN) for _ in range(150)] + [
        (HOT_ROW, col) for col in range(24)
    ] * 2
    # Add two separate connected components: a chain and an isolated cell.
    cells += [(50 + i // 2, 30 + (i + 1) // 2) for i in range(16)] + [(61, 41)]
    rows = []
    for rating_id, (row, col) in zip(rng.sample(range(-50, 5000), len(cells)), cells):
        received_hour = 12 * rng.randrange(80)
        delay_hours = rng.choice([0, 0, 12, 24, 24.001, 300, -2, None])
        rated_at = (
            None
            if delay_hours is None
            else hours_after_start(received_hour - delay_hours)
        )
        rows.append(
            (
                rating_id,
                row,
                col,
                rng.choice([-1.0, 0.0, 1.0, 2.5, 3.0, 4.0, 5.0]),
                rated_at,
                hours_after_start(received_hour),
            )
        )
    invalid_ratings = [
        (None, 1, 3.0),
        (1, None, 3.0),
        (-1, 99, 3.0),
        (None, 1, None),
        *((99, 98, value) for value in BAD_VALUES),
    ]
    rows += [
        (6000 + n, *values, hours_after_start(n), hours_after_start(n))
        for n, values in enumerate(invalid_ratings)
    ]
    rows += [rows[600]] * 350 + rows[::9]
    rng.shuffle(rows)
    return rows


def _generate_factors(rng: random.Random, count: int) -> list[tuple]:
    vectors = {
        vector_id: _generate_vector(rng)
        for vector_id in range(-1, count)
        if vector_id % 11 != 9
    }
    vectors.update(zip(range(count - 14, count), INVALID_VECTORS))
    vectors.update(
        {
            1: [0.0] * 10,
            2: vectors[0],
            4: [2 * x for x in vectors[0]],
            5: [-0.0, -(2.0**-20)] * 5,
        }
    )
    vectors.update(dict.fromkeys(range(100, 115), vectors[6]))
    return list(vectors.items())


def _generate_updates(rng: random.Random) -> list[tuple]:
    keys = [(rng.choice("wh"), rng.randrange(70)) for _ in range(40)] + [
        ("h", HOT_COLUMN)
    ] * 25
    keys += [("W", 1), (" w", 1), (None, 1), ("x", 1), ("w", None), ("w", -1)]
    updates = [(*key, _generate_vector(rng)) for key in keys] + [
        ("h", HOT_COLUMN, vector) for vector in INVALID_VECTORS
    ]
    rows = [
        (update_id, *update, hours_after_start(48 * rng.randrange(20)))
        for update_id, update in enumerate(updates)
    ]
    return rows + rows[::4]


def _generate_requests(rng: random.Random) -> list[tuple]:
    cells = [(rng.randrange(50), rng.randrange(30)) for _ in range(150)] + [
        (HOT_ROW, HOT_COLUMN)
    ] * 90
    cells += [(None, 1), (1, None), (-1, 0), (0, -1), (None, None), (500, 500)]
    rows = [
        (request_id, *cell, hours_after_start(12 * rng.randrange(80)))
        for request_id, cell in enumerate(cells)
    ]
    return rows + rows[::5]


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    def generate_valid_lines(count: int) -> list[str]:
        cols = [rng.choice([4, rng.randint(1, 13)]) for _ in range(count)]
        return [f"{rng.randint(1, 30)},{col},{rng.randint(1, 4)}" for col in cols]

    edge_cases = [line for line, _, _ in EDGE_CASE_LINES]
    files = {
        "b/first file.csv": edge_cases + generate_valid_lines(90),
        "A.csv": generate_valid_lines(110),
        "a.csv": ["", "33,15,2", "x"],
    }
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    return [(3 * i + 5, name, line) for i, (name, line) in enumerate(lines)][::-1]


def _generate_model_text(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def generate_csv_fields(count: int) -> str:
        edge_cases = ["", "nan", "inf", " 0.5000 ", '"0.2500"', "-0.0000", "1e-3"]
        values = [f"{rng.uniform(-0.5, 1):.4f}" for _ in range(count)]
        return ",".join(
            rng.choice(edge_cases) if rng.random() < 0.1 else value for value in values
        )

    # W file name, H file name, W line count, W rank, H field count, H rank.
    models = [
        ("w.csv", "h.csv", 28, 4, 14, 3),
        ("run7_W_0.csv", "run7_H_0.csv", 30, 2, 16, 2),
        ("run7_W_1.csv", "run7_H_1.csv", 36, 4, 12, 3),
        ("run7_W_2.csv", "run7_H_2.csv.tmp", 30, 3, 12, 1),
        ("run7_W_3.csv", "run7_H_3.csv", 30, 3, 12, 3),
        ("run7_W_02.csv", "run7_H_02.csv", 5, 1, 6, 1),
        ("x/W_1_W_0.csv", "x/W_1_H_0.csv", 30, 1, 12, 1),
        ("W_0.csv", "H_0.csv", 9, 2, 7, 2),
        ("W_1.csv", "H_1.csv", 3, 2, 9, 2),
        ("lateW_1.csv", "lateH_1.csv", 4, 2, 6, 2),
        ("swapH_0.csv", "swapW_0.csv", 4, 2, 6, 2),
    ]
    w_lines, h_pieces = [], []
    for w_name, h_name, n_lines, w_rank, n_fields, h_rank in models:
        w_lines += [
            (w_name, line_no, generate_csv_fields(1 if line_no == 2 else w_rank))
            for line_no in range(n_lines)
            if line_no != 6
        ]
        for factor in range(h_rank):
            split_index = rng.randint(1, 4)
            h_pieces += [
                (h_name, factor, 0, generate_csv_fields(split_index)),
                (
                    h_name,
                    factor,
                    split_index + factor % 2,
                    generate_csv_fields(n_fields - split_index - 1),
                ),
            ]
    return w_lines, h_pieces


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    w_lines, h_pieces = _generate_model_text(rng)
    return {
        "ratings": _generate_ratings(rng),
        "row_factors": _generate_factors(rng, 48),
        "col_factors": _generate_factors(rng, 34),
        "factor_updates": _generate_updates(rng),
        "cell_requests": _generate_requests(rng),
        "rating_lines": _generate_rating_lines(rng),
        "w_lines": w_lines,
        "h_pieces": h_pieces,
        "train_configs": [
            (1, 3, 2, 2, 0.7, 0.1),
            (2, 3, 2, 2, 0.7, 0.1),
            (3, 1, 3, 0, 0.6, 0.0),
            (4, 3, 2, 2, 0.0, 0.1),
            (5, 0, 2, 1, 0.6, 0.1),
            (6, 3, None, 1, 0.6, 0.1),
            (7, 3, 2, 1, math.nan, 0.1),
            (8, 3, 2, 1, 0.6, math.inf),
            (9, 3, 2, -1, 0.6, 0.1),
        ],
    }


# A 5 × 4 matrix whose row 2 and column 2 are unobserved, and a model of rank 2 for it.
SMALL_RATINGS = [
    (0, 0, 5.0),
    (0, 3, 3.0),
    (1, 0, 4.0),
    (1, 1, 1.0),
    (3, 1, 2.0),
    (3, 3, 4.0),
    (4, 0, 1.0),
    (4, 3, 5.0),
]
SMALL_W = {0: [1.0, 2.0], 1: [1.0, 1.0], 3: [2.0, 0.5], 4: [0.5, 1.0]}
SMALL_H = {0: [1.0, 2.0], 1: [1.0, 0.0], 3: [2.0, 1.0]}
