"""Small edge-case test tables. All posts, people and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import cycle
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallygrove.sources.tables import SCHEMAS
from tallygrove.spec import CENSUS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = SCHEMAS | {
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderpriority string"
    )
}

MONDAY = datetime(2025, 1, 6)

TEXTS = [
    None,
    "",
    "   ",
    "!!! 42",
    "solo",
    "Don't e-mail 42 cafés!",
    "up 99 down. Next",
    "red\tblue \t green\vgrey\fpink",
    "\t",
    "no\u00a0break \u0130stanbul \u212aelvin 世界 🙂",
    "The THE the well we'll",
    "echo echo echo echo",
    "first half\nsecond half\r\nthird\rlast",
    "tall tree " * 7 + "the tree of the tall",
]

_VALID_LINE = (
    "40, Shop, 1000, School, 9, Single, Clerk, Lodger, Group-A, F, 0, 0, 38, Here, low"
)


def make_census_line(labelled: bool = True, **overrides: object) -> str:
    """Build a census line from valid defaults and the given field overrides."""
    fields = dict(zip(CENSUS.names, _VALID_LINE.split(", "), strict=True)) | overrides
    return ", ".join(
        str(value) for name, value in fields.items() if labelled or name != "income"
    )


NUMBERS = ["+40", "040", "40.0", "4e1", " 41 ", "5.", ".5", "-0", "0", "-1", "1E-3"]
NON_NUMBERS = ["?", "", "4O", "1,200", "12d", "NaN", "Infinity", "1e999", "0x1p3", "."]
NON_NUMBERS += ["4\t", "\N{ARABIC-INDIC DIGIT FOUR}"]
_CATEGORIES = [
    "?",
    "",
    " Shop",
    "shop",
    '"Shop"',
    "NA",
    "null",
    "what?",
    "a\\b",
    "\uff5e",
    "🙂",
]
_LABELS = ["high", "high.", "low.", "low..", "HIGH", "?", "?.", "", ".", "low "]


def make_census_lines(seed: int, labelled: bool = True) -> list[str | None]:
    """Return malformed and edge-case lines, then valid lines labelled by age and marital status."""
    lines = [
        None,
        "",
        "  ",
        "\t",
        "# banner",
        "40, Shop",
        ", " * 14,
        _VALID_LINE + ", extra, more",
    ]
    lines += [make_census_line(labelled, age=value) for value in NUMBERS + NON_NUMBERS]
    lines += [
        make_census_line(labelled, fnlwgt=value, race="Unweighed")
        for value in ("0", "-5")
    ]
    lines += [
        make_census_line(labelled, capital_loss="?", hours_per_week="x", income="none")
    ]
    lines += [
        make_census_line(labelled, workclass=value, sex="?") for value in _CATEGORIES
    ]
    lines += [make_census_line(labelled, income=value) for value in _LABELS]
    lines += [
        make_census_line(labelled, occupation=f"Only-{seed}"),
        make_census_line(income=f"own-{seed}"),
    ]
    rng = random.Random(seed)
    for _ in range(90):
        age = rng.randint(20, 60)
        status = rng.choice(["Single", "Wedded", "Parted"])
        income = "high" if status == "Wedded" and age > 28 else "low"
        lines.append(
            make_census_line(labelled, age=age, marital_status=status, income=income)
        )
    return lines


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write `rows` to a single Parquet file using the schema of `table`."""
    columns = [column.split() for column in _SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_empty_tables(output_dir: Path) -> None:
    for table in _SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, [])


def write_edge_case_tables(output_dir: Path) -> None:
    contents = [
        None,
        "",
        "\ufeff",
        "\n\n",
        "\ufeffa b\r\n\r\nc\rd",
        "x\u2028y\x85z\n",
        *TEXTS * 2,
    ]
    languages = cycle(["en", "fr", None, "xx"])
    tables = {
        "post_lines": _post_rows(),
        "post_files": [(i, "same.txt", content) for i, content in enumerate(contents)],
        "documents": [
            (i, text, next(languages)) for i, text in enumerate(["ÉTÉ été"] * 4 + TEXTS)
        ],
        "stop_words": [
            *[
                ("en", w)
                for w in ("the", "the", "of", None, "", "we'll", "Next", "up ", "aKa")
            ],
            *[("fr", w) for w in ("été", "solo", "'tis", "as well")],
        ],
        "census_train": _census_rows(seed=1),
        "census_test": _census_rows(seed=2),
        "census_intake": _message_rows(),
        "model_scores": _score_rows(),
        "orders": _order_rows(),
    }
    for table, rows in tables.items():
        write_rows(output_dir / f"{table}.parquet", table, rows)


def _edge_case_timestamps() -> Iterable[datetime | None]:
    """Cycle through timestamps covering week and year boundaries, a null and a skipped week."""
    hours = [0, 7 * 24 - 1e-6, 7 * 24, None, 28 * 24, -6 * 24, 60 * 24, 8 * 24, 24]
    return cycle([None if h is None else MONDAY + timedelta(hours=h) for h in hours])


def _post_rows() -> list[tuple]:
    accounts = cycle([1, None, 2, 1, -3])
    timestamps = _edge_case_timestamps()
    rows = [
        (
            i - 5,
            next(accounts),
            next(timestamps),
            MONDAY + timedelta(days=2 * i - 9),
            text,
        )
        for i, text in enumerate(TEXTS * 3)
    ]
    return [*rows, *rows[5:9], rows[5], (99, 7, None, MONDAY, None)]


def _census_rows(seed: int) -> list[tuple]:
    rows = [
        (2 * i - 21, f"part-{i % 3}", line)
        for i, line in enumerate(make_census_lines(seed))
    ]
    return [*rows, (900, "blank", " "), (902, "tie", "a, b, c"), (904, "tie", "a, b")]


def _message_rows() -> list[tuple]:
    timestamps = _edge_case_timestamps()
    rows = [
        (
            i,
            None if i % 11 == 0 else i % 30,
            next(timestamps),
            MONDAY + timedelta(hours=i),
            line,
        )
        for i, line in enumerate(make_census_lines(seed=3, labelled=False))
    ]
    return rows + rows[::4] + rows[1::8]


def _score_rows() -> list[tuple]:
    rng = random.Random(4)
    timestamps = _edge_case_timestamps()
    events = []
    for record_id in range(60):
        label = float(record_id % 4 == 0)
        for model in ("forest", "boosting", "forest", "Ünïcode"):
            if rng.random() < 0.8:
                events.append(
                    (
                        model,
                        record_id,
                        label,
                        round(0.3 * label + 0.7 * rng.random(), 1),
                    )
                )
        events.append(("margin", record_id, label, rng.gauss(40 * label, 30)))
        events.append(("prior", record_id, label, 0.25))
    events += [
        ("positives", 1, 1.0, 0.9),
        ("positives", 2, 1.0, 1.0),
        ("negatives", 1, 0.0, 0.7),
    ]
    events += [
        ("margin", 3, 0.0, -0.0),
        ("margin", 4, 1.0, 0.0),
        ("unlabelled", 1, None, 0.5),
    ]
    events += [("forest", 5, 0.0, score) for score in (None, nan, inf, -inf)]
    events += [("forest", 6, label, 0.5) for label in (None, -1.0, 0.5, nan)]
    rows = []
    for i, (model, record_id, label, score) in enumerate(events):
        fold = None if i % 17 == 0 else record_id % 3
        prediction = None if i % 19 == 0 else float((score or 0) > 0.5)
        rows.append(
            (i, model, record_id, fold, next(timestamps), label, score, prediction)
        )
    return rows


def _order_rows() -> list[tuple]:
    statuses = cycle(["O", "F", "P", "?", None])
    priorities = cycle(["high", "?", None, ""])
    customers = [9, 10, None, *range(100, 260), *[7] * 60]
    prices = [1.5] * (len(customers) - 4) + [None, nan, inf, -2.0]
    return [
        (i, customer, next(statuses), price, next(priorities))
        for i, (customer, price) in enumerate(zip(customers, prices, strict=True))
    ]
