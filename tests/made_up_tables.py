"""Synthetic raw tables for tests. The edge-case and corrupt values are intentional."""

import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from offerlens.schemas import COMPLETED, RECEIVED, VIEWED
from offerlens.sources import tables

AMOUNTS = [
    *[
        "0",
        "-0",
        "50",
        "50.01",
        "3.",
        ".5",
        "+7",
        "-1",
        "-12.5",
        " 4.25\t",
        "1e1",
        "2E-1",
        "900",
    ],
    *[
        "",
        "n/a",
        "12,50",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1d",
        "0x10",
        "٣",
        "1_0",
        None,
    ],
]


def received(person: str | None, offer: str | None, time: int | None) -> tuple:
    return person, RECEIVED, time, {"offer id": offer}


def viewed(person: str | None, offer: str | None, time: int | None) -> tuple:
    return person, VIEWED, time, {"offer id": offer}


def make_completed_event(
    person: str | None, offer: str | None, time: int | None
) -> tuple:
    return person, COMPLETED, time, {"offer_id": offer}


def make_transaction_event(
    person: str | None, amount: str | None, time: int | None
) -> tuple:
    return person, "transaction", time, {"amount": amount}


def write(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all raw tables to a directory as Parquet. Tables with no given rows are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in tables.SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, tables.table_path(str(output_dir), name))
    return str(output_dir)


def generate_edge_case_events(count: int, seed: int) -> list[tuple]:
    """Generate events with ties, duplicates, nulls, outlier times and key skew.

    One account holds about a third of the events.
    """
    rng = random.Random(seed)
    persons = ["guest"] * 8 + ["a", "A", "b", "c", "d", "e", "f", "g", "007", ""]
    persons += ["é", "e\u0301", "no profile", 'x,"y"\n', None]
    offers = ["o1", "o1", "o2", "o3", "o4", "", "O1", "retired", None]
    times = [*range(0, 240, 6), -30, -1, 65_535, 65_536, 400_000, None]
    events = []
    for _ in range(count):
        person = rng.choice(persons)
        offer = rng.choice(offers)
        time = rng.choice(times)
        amount = rng.choice([rng.choice(AMOUNTS), f"{rng.uniform(1, 60):.2f}"])
        edge_case_type = rng.choice(
            [RECEIVED, VIEWED, "Offer Received", "offer viewed ", "", None]
        )
        edge_case_payload = rng.choice(
            [
                None,
                {},
                {"offer_id": offer},
                {"offer id": offer, "amount": amount, "note": "🎁"},
            ]
        )
        candidates = [received(person, offer, time)] * 4 + [
            viewed(person, offer, time)
        ] * 2
        candidates += [make_transaction_event(person, amount, time)] * 3 + [
            (person, edge_case_type, time, edge_case_payload)
        ]
        events.append(rng.choice(candidates))
    return [*events, *events[:20], (None, None, None, None)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    history = generate_edge_case_events(700, seed=1)
    history += [received("untimed", "o1", None), received("refunded", "o2", 9)]
    history += [
        make_transaction_event("refunded", "-1", 9),
        make_transaction_event("idle", "5", 1),
    ]
    incremental_events = (
        generate_edge_case_events(150, seed=2)
        + history[:10]
        + [received("idle", "unsent", 300)]
    )
    return {
        tables.OFFERS: [
            ("o1", 5, 10, 1.0, "bogo", ["email", "web", "web"]),
            ("o2", None, 20, math.nan, "discount", ["Web", None, "social", "email"]),
            ("o3", 0, None, 0.25, "informational", []),
            ("o4", 7, 3, math.inf, None, None),
            ("", 2, 7, 10.0, "", ["mobile", "kiosk", ""]),
            ("unsent", 9, 1, None, "Discount", ["web", "mobile", "social"]),
        ],
        tables.CUSTOMERS: [
            ("guest", None, 120, "20200229", None),
            ("a", "M", 100, "20190101", 50_000.0),
            ("b", "F", 101, "20210229", math.nan),
            ("c", "O", 0, "2021-03-05", -math.inf),
            ("d", "o", None, "00010101", 0.0),
            ("e", "M ", -4, "00000101", 72_000.0),
            ("f", "", 35, "20210305\n", 31_000.5),
            ("g", "F", 35, "15821010", 90_000.0),
            ("007", "M", 61, "２０２１０３０５", 44_000.0),
            ("", "f", 18, None, 12.0),
            ("é", "M", 47, "99991231", 66_000.0),
            ("untimed", "F", 22, " 20220101", 39_000.0),
            ("refunded", "M", 58, "202411", 81_000.0),
            ("idle", "F", 29, "20231130", 57_000.0),
        ],
        tables.EVENTS: history,
        tables.DELIVERIES: [
            (*event, (-1, 0, 7)[index % 3])
            for index, event in enumerate(incremental_events)
        ],
    }
