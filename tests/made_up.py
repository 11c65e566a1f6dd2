"""Small test datasets. All rows, including the corrupted text, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NAN, INFINITY = float("nan"), float("inf")

_ID = pa.int64()
_TIME = pa.timestamp("us")
_SCORE = pa.float32()
_TEXT = pa.string()
_PAIR = {"user_id": _ID, "item_id": _ID}
COLUMNS = {
    "ratings": {"rating_id": _ID, **_PAIR, "score": _SCORE, "rated_at": _TIME},
    "rating_feed": {
        "event_id": _ID,
        **_PAIR,
        "score": _SCORE,
        "rated_at": _TIME,
        "received_at": _TIME,
    },
    "score_pairs": {"pair_id": _ID, "request_id": _ID, **_PAIR, "requested_at": _TIME},
    "user_factors": {"user_id": _ID, "features": pa.list_(_SCORE)},
    "item_factors": {"item_id": _ID, "features": pa.list_(_SCORE)},
    "rating_lines": {"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT},
    "factor_lines": {"line_id": _ID, "side": _TEXT, "line_text": _TEXT},
}

# Maps each raw rating line to its parsed rating or its first parse error.
RATING_LINES = {
    "1\t2\t3.5": (1, 2, 3.5),
    "+1\t002\t+.5\t1672531200": (1, 2, 0.5),
    "-1\t-0\t4.\t\t": (-1, 0, 4.0),
    '2\t1\t  35e-1 \t"an unclosed note, ñ': (2, 1, 3.5),
    f"{LARGEST}\t{SMALLEST}\t-1E+2": (LARGEST, SMALLEST, -100.0),
    f"{'0' * 40}7\t1\t1e-60": (7, 1, 0.0),
    "": "short",
    "   ": "short",
    "1\t2": "short",
    "1,2,3": "short",
    "user\titem\tscore": "bad_id",
    "\t\t": "bad_id",
    "1\t 2\t3": "bad_id",
    "1.0\t2\t3": "bad_id",
    '"1"\t2\t3': "bad_id",
    "١\t2\t3": "bad_id",
    f"{LARGEST + 1}\t2\t3": "bad_id",
    "1\t2\t": "bad_score",
    "1\t2\t.": "bad_score",
    "1\t2\tNaN": "bad_score",
    "1\t2\t-Infinity": "bad_score",
    "1\t2\t1e60": "bad_score",
    "1\t2\t3f": "bad_score",
    "1\t2\t0x1p2": "bad_score",
    "1\t2\t４": "bad_score",
    "1\t2\t3\r": "bad_score",
    "1\t2\t3 ": "bad_score",
}


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write all standard tables as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, columns in COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build tables with nulls, extreme ids, ties, hot keys, duplicate events and invalid vectors."""
    rng = random.Random(7)
    users = [*range(2, 40), *[5] * 12, -1, -17, LARGEST, SMALLEST, None]
    items = [*range(30), *[3] * 16, -16, 2**40, LARGEST, None]
    scores = [
        *[0.5, 2.0, 3.0, 3.3, 4.0, 5.0] * 5,
        0.0,
        -0.0,
        -1.0,
        8.0,
        NAN,
        INFINITY,
        None,
    ]
    # 12-hour steps land exactly on 24-hour window boundaries and span a month end and a DST change.
    timestamps = [
        datetime(2024, 2, 29, 2, 30) + timedelta(hours=12 * step) for step in range(24)
    ]

    def sample_rating() -> tuple:
        return tuple(map(rng.choice, (users, items, scores, [*timestamps, None])))

    def make_factors(ids: list) -> list[tuple]:
        ids = sorted({*ids, 100, 101} - {None, 6, 7})
        vectors = {id_: [rng.gauss(0.3, 0.2) for _ in range(32)] for id_ in ids}
        base = vectors[10]
        vectors |= {11: base, 12: base, 13: [2 * value for value in base]}
        vectors |= {
            14: [0.0] * 32,
            15: [-0.0] * 32,
            16: [],
            17: base[1:],
            18: [*base, 1.0],
        }
        vectors |= {
            id_: [*base[1:], invalid]
            for id_, invalid in ((19, NAN), (20, -INFINITY), (21, None))
        }
        return list(vectors.items())

    chain = [(200 + step // 2, 200 + (step + 1) // 2, 3.0, None) for step in range(9)]
    events = [
        (3 * i - 50, *sample_rating(), rng.choice(timestamps[16:])) for i in range(400)
    ]
    feed = [*events, *rng.choices(events, k=60), *[events[0]] * 20]
    rng.shuffle(feed)
    files = ["a.tsv", "A.tsv", "", "_hidden", ".dot", "in/a folder%20=ñ*", "007"]
    lines = [
        (name, line)
        for name in files[1:]
        for line in rng.choices(list(RATING_LINES), k=30)
    ]
    lines += [
        (files[0], f"{rng.randrange(9)}\t{rng.randrange(9)}\t{i % 5}")
        for i in range(200)
    ]
    lines += [("every kind", line) for line in RATING_LINES] + [("blank", "")]
    values = " ".join(["0.5", "-1.0E-4", "+.25", "4.", "1e0"] * 2)
    records = [
        f"{id_}: {values} " for id_ in (1, 2, "+03", -1, LARGEST, LARGEST + 1, "4 ")
    ]
    records += [
        f"2: {values.replace('4.', '2.')}",
        f"1: {values.replace('4.', 'NaN')} ",
        "A heading",
    ]
    records += [
        f"5: {values}  ",
        f"6: {values} 1.0 ",
        f"7: {values}e99",
        f"8:{values}",
        "",
        "9: ",
    ]
    records += [f"10: {values.replace('1e0', '1e99')}", f"11: 0.5 11: {values} "]
    return {
        "ratings": [
            (7 * i - 70, *row)
            for i, row in enumerate([*chain, *(sample_rating() for _ in range(900))])
        ],
        "rating_feed": feed,
        "score_pairs": [
            (
                i,
                rng.choice([1, 1, 1, *range(9)]),
                *sample_rating()[:2],
                rng.choice(timestamps[16:]),
            )
            for i in range(400)
        ],
        "user_factors": make_factors(users),
        "item_factors": make_factors(items),
        "rating_lines": [(i, *line) for i, line in enumerate(lines)],
        "factor_lines": [
            (3 * i + side_index, side, record)
            for side_index, side in enumerate(("user", "item", "User"))
            for i, record in enumerate(records)
        ],
    }


def generate_low_rank_ratings(
    n_users: int, n_items: int, n_ratings: int, seed: int = 0
) -> pa.Table:
    """Generate noise-free ratings around 3 from two latent factors, with no user or item biases."""
    rng = np.random.default_rng(seed)
    users = rng.integers(n_users, size=n_ratings)
    items = rng.integers(n_items, size=n_ratings)
    return generate_low_rank_scores(users, items)


def generate_low_rank_scores(users: np.ndarray, items: np.ndarray) -> pa.Table:
    """Generate noise-free low-rank ratings for the given user-item pairs."""
    scores = 3 + np.cos(users * 0.7 - items * 1.3)
    return pa.table(
        {
            "rating_id": np.arange(len(users)),
            "user_id": users,
            "item_id": items,
            "score": scores,
        }
    )
