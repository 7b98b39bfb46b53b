"""Helpers for building small test tables. All rows, including the malformed JSON lines, are synthetic."""

import itertools
import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptally.sources.tables import SCHEMAS

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
NBSP = "\N{NO-BREAK SPACE}"

_FILES_PER_TABLE = 3
_ids = itertools.count(1)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given ``timedelta`` offset from Monday, 3 March 2025, 00:00 UTC."""
    return MONDAY + timedelta(**offset)


def make_event(
    event_type: str | None = "view", time: datetime | None = MONDAY, **overrides
) -> dict:
    """Build a ``shop_events`` row, by default with a unique id and no ingestion delay."""
    defaults = {
        "event_id": next(_ids),
        "event_type": event_type,
        "event_time": time,
        "received_at": time or MONDAY,
    }
    return defaults | overrides


def put(
    put_id: int, row_key: str | None, cells: dict, time: datetime = MONDAY, **overrides
) -> dict:
    """Build a ``cell_puts`` row."""
    return {
        "put_id": put_id,
        "issued_at": time,
        "store_table": "counts",
        "row_key": row_key,
        "column_family": "f",
        "qualifiers": list(cells),
        "cell_values": list(cells.values()),
    } | overrides


def make_arrow_table(rows: Iterable[dict | Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def write_shop(data_dir: Path, **tables: list) -> str:
    """Write the shop tables as Parquet, splitting each into several files so that no task reads all its rows."""
    for name, ddl in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(_FILES_PER_TABLE):
            rows = tables.get(name, [])[part::_FILES_PER_TABLE]
            pq.write_table(
                make_arrow_table(rows, ddl),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[dict | str]) -> str:
    """Write a JSON Lines file, serializing dicts and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ),
        "utf-8",
    )
    return str(path)


# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_IDS = [None, "", " 1", "null", "～", "\U00020bb7"]
_CATEGORIES = [f"c{i}" for i in range(12)] + _EDGE_CASE_IDS
_PRODUCTS = ["204", "1204", "9", "10", "p"] + _EDGE_CASE_IDS
_ADDRESSES = [
    "X 1",
    "X 11",
    f"X{NBSP} 1",
    f"X 1{NBSP}+",
    f"{NBSP}{NBSP}++",
    "x 1",
    NBSP,
    "é",
    "é",
    *_EDGE_CASE_IDS,
]
_TYPES = (
    ["view"] * 8
    + ["cart"] * 3
    + ["purchase"] * 2
    + ["remove_from_cart", "wishlist", "View", " view", "", None]
)
_PRICES = [
    None,
    Decimal("0.00"),
    Decimal("-1.00"),
    Decimal("9.99"),
    Decimal("19.98"),
    Decimal("9999999999.99"),
]
_TICK = timedelta(microseconds=1)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate shop tables with nulls, ties, boundary timestamps and one visitor with a third of the events."""
    rng = random.Random(seed)
    return {
        "shop_events": _make_edge_case_events(rng),
        "event_lines": _make_edge_case_lines(rng),
        "stored_cells": _make_edge_case_cells(rng),
        "cell_puts": _make_edge_case_puts(rng),
        "product_versions": [
            (
                version,
                rng.choice(["204", "204", "1204", "9", "", "null", "unsold"]),
                at(days=rng.randrange(-2, 16, 2)),
                rng.choice(_CATEGORIES),
                rng.choice([None, "", "Acme", "acme", "Bolt"]),
                rng.choice([None, "", "RED  kettle", "blue kettle", "garden hose"]),
                rng.choice(_PRICES),
            )
            for version in range(60)
        ],
        "category_tree": [
            *((f"c{i}", f"c{i - 1}", "chain") for i in range(1, 7)),
            ("c0", None, None),
            ("c7", "c8", "loop"),
            ("c8", "c9", "loop"),
            ("c9", "c7", "loop"),
            ("", "c9", "below the loop"),
            ("c10", "c10", "its own parent"),
            ("null", "unlisted", "orphan"),
            ("idle", "c3", "no events"),
        ],
        "area_directory": [
            ("X 1", "North"),
            ("X 11", "North"),
            ("", "South"),
            ("é", None),
            ("Idle", "South"),
        ],
    }


def _make_edge_case_events(rng: random.Random) -> list[dict]:
    def make_random_event(time: datetime | None) -> dict:
        visitor_id = 0 if rng.random() < 1 / 3 else rng.randrange(1, 25)
        return make_event(
            rng.choice(_TYPES),
            time,
            category_id=rng.choice(_CATEGORIES[: rng.choice([2, 99])]),
            product_id=rng.choice(_PRODUCTS[: rng.choice([2, 99])]),
            address_name=rng.choice(_ADDRESSES),
            user_id=rng.choice([None, visitor_id, visitor_id, visitor_id // 2 * 2]),
            device_id=rng.choice([None, *[visitor_id] * 9]),
            session_id=rng.choice(
                [None, *[f"s{visitor_id * rng.randrange(1, 9)}"] * 9]
            ),
            price=rng.choice(_PRICES),
        )

    events = []
    for _ in range(2400):
        time = (
            at(days=rng.randrange(16), minutes=30 * rng.randrange(-3, 4))
            + rng.choice([0, 0, 0, 1, -1]) * _TICK
        )
        delay = (
            timedelta(minutes=rng.choice([0, 0, 0, 0, 1, 45, 120, -5, 5000]))
            + rng.choice([0, 0, 1, -1]) * _TICK
        )
        event_time = rng.choice(
            [time] * 30 + [None, datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc)]
        )
        events.append(make_random_event(event_time) | {"received_at": time + delay})

    for device_id, view_count in ((100, 20), (101, 19)):
        burst_columns = {"device_id": device_id, "category_id": "c5", "product_id": "p"}
        events += [
            make_event("view", at(days=10, seconds=second), **burst_columns)
            for second in range(view_count)
        ]
    events += [
        make_event("cart", category_id="unviewed", product_id="unviewed"),
        make_event("purchase", product_id="add-on"),
    ]

    # A redelivered event is either an exact duplicate or a later arrival that may differ in any column.
    for original in rng.sample(events, 200):
        delay = timedelta(days=rng.choice([0.01, 9]))
        redelivery = {
            "event_id": original["event_id"],
            "received_at": original["received_at"] + delay,
        }
        events.append(
            rng.choice(
                [
                    original,
                    original | redelivery,
                    make_random_event(original["event_time"]) | redelivery,
                ]
            )
        )
    rng.shuffle(events)
    return events


def _make_edge_case_lines(rng: random.Random) -> list[tuple]:
    valid = (
        '{"event_type":"view","category_id":"c1","product_id":"9","address_name":"X 1"}'
    )
    lines = [
        *(
            "",
            " \t",
            "plain text",
            "42",
            "null",
            '"view"',
            "[]",
            f"[{valid}]",
            valid[:-1],
            valid + valid,
            f"{valid} x",
        ),
        *(
            f"{valid},{valid}",
            f"{valid}]",
            valid.replace('"', "'"),
            f" {valid}\t",
            "{}",
            f'{{"inner":{valid}}}',
        ),
        valid.replace(",", ",\n"),
        valid.replace("event_type", "Event_Type"),
    ]
    event_times = [
        "2025-03-09 02:30:00",
        "2025-03-04 23:59:59",
        "2025-02-30 00:00:00",
        "2025-3-4 1:02:03",
        "2025-03-04",
        5,
    ]
    for _ in range(500):
        fields = {
            "event_type": rng.choice(_TYPES),
            "category_id": rng.choice([*_CATEGORIES, 7310000852757271166, False]),
            "product_id": rng.choice([*_PRODUCTS, 204, {"sku": [1, "a"]}]),
            "address_name": rng.choice(_ADDRESSES),
            "event_time": rng.choice(event_times),
            "user_id": rng.choice(["1", 2]),
            "session_id": rng.choice(["s", None]),
        }
        sampled_fields = rng.sample(sorted(fields.items()), rng.choice([5, 7, 7, 7]))
        lines.append(json.dumps(dict(sampled_fields), ensure_ascii=rng.random() < 0.5))
    files = [rng.choice("abc") for _ in lines]
    lines, files = [*lines, *lines[::7], valid, valid], [
        *files,
        *files[::7],
        "clean",
        "clean",
    ]
    return [
        (line_id, file, at(days=ord(file[0]) % 5), line)
        for line_id, (file, line) in enumerate(zip(files, lines))
    ]


def _make_edge_case_cells(rng: random.Random) -> list[tuple]:
    counts = [
        "1",
        "007",
        "-3",
        "",
        " 4",
        "+5",
        "5\n",
        "many",
        "٣",
        "9223372036854775807",
        "9223372036854775808",
    ]
    values_by_qualifier = {
        "area": ["X 1", "X 11", "", "null"],
        "product_id": ["204", "1204", "gone"],
        "category_id": ["c1"],
        "remark": ["checked"],
        **dict.fromkeys(["viewCount", "cartCount", "purchaseCount"], counts),
    }
    table_families = [
        ("top3", "top3_area_count"),
        ("top3", "audit"),
        ("counts", "f"),
        ("Counts", "f"),
        ("a/b=%c", "f"),
    ]
    return [
        (table, f"k{row}", family, qualifier, rng.choice(choices))
        for (table, family), row, (qualifier, choices) in itertools.product(
            table_families, range(20), values_by_qualifier.items()
        )
        if rng.random() < 0.8
    ]


def _make_edge_case_puts(rng: random.Random) -> list[dict]:
    puts = [put(0, None, {"viewCount": "1"}, store_table="Counts")]
    for put_id in range(1, 300):
        cell_count = rng.choice([0, 1, 2, 3, 3])
        qualifiers = rng.choices(
            ["viewCount", "cartCount", "", None], [9, 9, 1, 1], k=cell_count
        )
        values = rng.choices(
            ["1", "2", "3", "", None],
            [6, 6, 6, 1, 1],
            k=cell_count + rng.choice([0, 0, 0, 0, 1, -1]),
        )
        puts.append(
            put(
                put_id,
                rng.choice(
                    ["k0"] * 6 + [f"k{i}" for i in range(15, 25)] + [None, "", " "]
                ),
                {},
                at(hours=rng.randrange(4)),
                store_table=rng.choice(["counts", "counts", "new table", ""]),
                column_family=rng.choice(["f"] * 10 + ["g", "", None]),
                qualifiers=rng.choice([qualifiers] * 20 + [None]),
                cell_values=rng.choice([values] * 20 + [None]),
            )
        )
    return puts + rng.sample(puts, 40)
