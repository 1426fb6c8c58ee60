"""Small test archives. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import csv
import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from epilake.feeds import FEEDS, Feed

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}
_LANDING_FIELDS = [("delivery", pa.int32()), ("landed_at", pa.timestamp("us"))]

FILES_SCHEMA = pa.schema(
    [("file_id", pa.int64()), ("feed", pa.string()), *_LANDING_FIELDS]
    + [("file_name", pa.string()), ("csv_text", pa.string())]
)

_SERIES_KEYS = [
    "NA",
    "NA_A",
    "NA_B",
    "NA_B_1",
    "NA_B_2",
    "Q_X_1",
    "Q_X_1_deep_down",
    "É_ü",
]
_DIRTY_KEYS = [
    None,
    "",
    " ",
    "na_a",
    " NA_A",
    "NA_A ",
    "NA-A",
    "_",
    "_A",
    "__A",
    "NA_",
    "NA__B",
]
_DIRTY_KEYS += [
    "null",
    "007",
    'a,"b"',
    "a\\",
    "a\nb",
    "😀😀😀😀😀😀😀😀😀😀",
    "ten chars  ",
    "\tNA",
]
_DIRTY_KEYS += ["a\rb", "a\r\nb", "NA\r", "#NA", '""']
_DIRTY_DATES = [
    None,
    date(21, 1, 5),
    date(2012, 1, 15),
    date(2031, 3, 4),
    date(2020, 12, 31),
]
_DIRTY_DATES += [date(2021, 3, 14)]
_DELIVERIES = [-1, 0, 0, 0, 1, 2, 4, 5]
_DIRTY_NUMBERS = [
    "",
    " 7",
    "7 ",
    "7\n",
    "+7",
    "1e3",
    "1,204",
    "12.5",
    "12.00",
    "٣",
    "NaN",
    "-",
    "9" * 13,
]
_DIRTY_NUMBERS += ["-0", "007", "-12.0", "9" * 12, ".5", "5."]


def lines_schema(feed: Feed) -> pa.Schema:
    """Return the Arrow schema of a feed's lines in the archive."""
    types = feed.column_types | dict.fromkeys(
        feed.measures if feed.lands_as_text else (), "string"
    )
    feed_fields = [(name, _ARROW_TYPES[types[name]]) for name in feed.header]
    return pa.schema([("line_id", pa.int64()), *_LANDING_FIELDS, *feed_fields])


def write_archive(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all archive tables as Parquet. Any not in ``tables`` are written empty."""
    schemas = {feed.name: lines_schema(feed) for feed in FEEDS} | {
        "landed_files": FILES_SCHEMA
    }
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_delivery_file(
    landing_dir: Path, feed: Feed, delivery: int, *lines: Mapping[str, object]
) -> Path:
    """Write a CSV with the feed's header to the landing directory. Omitted fields are empty."""
    folder = landing_dir / feed.name / f"delivery={delivery}"
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{len(list(folder.iterdir()))}.csv"
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, feed.header)
        writer.writeheader()
        writer.writerows(lines)
    return path


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate feeds and files with unordered IDs and frequent data quality issues of all kinds."""
    rng = random.Random(seed)
    tables = {feed.name: _generate_lines(rng, feed) for feed in FEEDS}
    return tables | {
        "landed_files": _with_duplicates(
            rng, [_generate_file(rng, n) for n in range(150)]
        )
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_landing_metadata(rng: random.Random, delivery: int) -> dict:
    delay = timedelta(weeks=delivery, minutes=30 * rng.randrange(400))
    return {"delivery": delivery, "landed_at": datetime(2021, 3, 14) + delay}


def _generate_lines(rng: random.Random, feed: Feed) -> list[dict]:
    days = [date(2021, 2, 1) + timedelta(n) for n in range(77 if feed.dated else 2)]
    keys = [(key, day) for key in _SERIES_KEYS for day in days if rng.random() < 0.98]
    keys += [(key, rng.choice(days[:4])) for key in _DIRTY_KEYS if rng.random() < 0.8]
    keys += [(rng.choice(_SERIES_KEYS + _DIRTY_KEYS), day) for day in _DIRTY_DATES * 3]
    line_keys = [key for key in keys for _ in range(rng.choice([1, 1, 2, 4]))]
    line_ids = rng.sample(range(-(2**61), 2**61), len(line_keys))
    lines, values = [], None
    for line_id, (key, day) in zip(line_ids, line_keys):
        if values is None or rng.random() < 0.7:
            values = {name: _generate_value(rng, feed, name) for name in feed.measures}
        metadata = _generate_landing_metadata(rng, rng.choice(_DELIVERIES))
        lines.append(
            {"line_id": line_id, **metadata, "location_key": key, "date": day, **values}
        )
    return _with_duplicates(rng, lines)


def _generate_value(rng: random.Random, feed: Feed, measure: str) -> object:
    number = rng.choice([0, 3, 8, 20, 25, 41, 60, 60, 400, -5])
    is_dirty = rng.random() < 0.03
    if feed.lands_as_text:
        return (
            rng.choice([None, *_DIRTY_NUMBERS])
            if is_dirty
            else f"{number}{rng.choice(['', '.0'])}"
        )
    if feed.measure_type == "bigint":
        return rng.choice([None, 10**13]) if is_dirty else number
    if is_dirty or (feed.name in ("vaccinations", "health") and rng.random() < 0.3):
        return rng.choice([None, None, math.nan, math.inf, -math.inf, -0.0, 0.0])
    if measure == "population":
        return rng.choice([0.0, 900.0, 900.0, 200_000.0, 200_000.0, None])
    if measure == "human_development_index":
        return rng.choice([0.4, 0.55, 0.7, 0.8, 0.93])
    return number / 4 if feed.dated else rng.choice([64.5, 70.0, 80.0, 100.0, 450.0])


def _generate_file(rng: random.Random, file_id: int) -> dict:
    feed = rng.choice(FEEDS + FEEDS[:3])
    header = rng.sample(feed.header, len(feed.header) - rng.choice([0, 0, 0, 1, 3]))
    header += rng.choice([[], [], [], ["note"], [header[0]], ["DATE", ""], ["x", "x"]])

    def generate_field(name: str) -> str:
        if name == "location_key":
            return rng.choice(_SERIES_KEYS + ["", " NA", "new"])
        if name == "date":
            bad_dates = [
                "2021-02-30",
                "2021-2-3",
                "03/02/2021",
                "",
                "2021-02-03 ",
                "2021-02-03T00",
            ]
            return rng.choice(
                ["2021-02-03", "2021-06-01", "2020-02-29"] * 6 + bad_dates
            )
        return rng.choice(["12", "7.0", "", "-3"] * 12 + _DIRTY_NUMBERS)

    lines = [",".join(header)] + [
        ",".join(map(generate_field, header)) for _ in range(rng.randrange(9))
    ]
    if rng.random() < 0.4:
        lines.insert(
            rng.randrange(len(lines) + 1), rng.choice(["", "\r", "x", lines[0]])
        )
    newline = rng.choice(["\n", "\r\n"])
    bom_prefix = "\N{BYTE ORDER MARK}" * rng.choice([0, 0, 0, 1, 1, 2])
    text = bom_prefix + newline.join(lines) + rng.choice([newline, newline, "", "\r"])
    return {
        "file_id": file_id,
        "feed": rng.choice([feed.name] * 20 + ["weather"]),
        **_generate_landing_metadata(rng, rng.choice([3, 7, 8])),
        "file_name": f"{feed.name}/{file_id}.csv",
        "csv_text": rng.choice([text] * 20 + [None, "", "\n"]),
    }
