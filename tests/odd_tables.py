"""Small tables of mostly edge-case values, skewed so that a third of the rows share one key.

All names, addresses, contact details and corrupted values here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import math
import random
import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.queries.lookups import EXAMPLE_ID
from tillhouse.schema import (
    AMOUNT_FIELDS,
    DECLARED_FIELDS,
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    REQUEST_SCHEMA,
    SILVER_SCHEMA,
)

EDGE_CASE_IDS = [
    EXAMPLE_ID,
    EXAMPLE_ID.upper(),
    EXAMPLE_ID.replace("-", ""),
    f"{{{EXAMPLE_ID}}}",
    f"urn:uuid:{EXAMPLE_ID}",
    f"{EXAMPLE_ID} ",
    f"{EXAMPLE_ID}\n",
    "n/a",
    "#1",
    " ",
    "",
]
FIRST_NAMES = ["Ada", "Ada", "Bo", "ada", " ", 'Bo "Bobby"', "Zoë", "😀", "ｚ", ""]
LAST_NAMES = [
    *["Zwellhorm"] * 6,
    *[
        "ZWELLHORM",
        "Zwellhorm ",
        "Zwéllhorm",
        "Zwellhor😀",
        "O'Velmarin",
        "Groß",
        "GROSS",
        "van Dijk",
        "Roth-Kern",
    ],
    *["Lind, jun.", "Жворен", "A", "B", "x" * 50, "x" * 51, "Kern\n", "Kern ", ""],
]
LOOKUP_NAMES = [
    *LAST_NAMES,
    "zwellhor",
    "Zwelhorm",
    "Zwlelhorm",
    "C",
    "AB",
    "Kern",
    " ",
    "x" * 49,
    "'; DROP TABLE x",
]
CITIES = [
    "Aue",
    "Aue",
    "aue",
    "Aue ",
    " Aue",
    "Köln",
    "Gießen",
    "Bad Aue, Kreis Süd",
    " ",
    "",
]
ADDRESSES = [
    *[
        "01067 Aue",
        "01067 Aue",
        "01067 aue",
        "1067   Köln ",
        "50667\tKöln",
        "50667 Köln",
        "10115",
        "10115 ",
    ],
    *[
        "10115  ",
        "10115Aue",
        "Aue",
        " 10115 Aue",
        '10115 "Aue", c\\o Bo\\',
        "10115 Aue\n",
        "10115 Aue\r\n",
    ],
    *[
        "10115 Aue\nHof",
        "10115\rAue",
        "10115 Aue ",
        "١٢٣ Aue",
        "10115 " + "Aue " * 1500,
        "",
    ],
]
BIRTHDAYS = [
    *["1990-02-03", "1990-02-03", "2000-02-29"],
    *["1900-02-29", "1990-2-3", " 1990-02-03", "03.02.1990", "0000-00-00", ""],
]
AMOUNTS = [
    *[
        "12.50",
        "12.5",
        "125e-1",
        " 12.50\t",
        "100",
        "20",
        ".19",
        "7.",
        "+3",
        "0.005",
        "0.004",
        "473274.17",
        "0",
        "-0",
    ],
    *[
        "-5.25",
        "1e30",
        "1e39",
        "1e-50",
        "NaN",
        "nan",
        "-NaN",
        "inf",
        "-Infinity",
        "12,50",
        "19%",
        "n/a",
        "-",
        "١",
        "",
    ],
]
QUANTITIES = [
    "1",
    "3",
    "3.7",
    "-3.7",
    " +3 ",
    "3.",
    ".5",
    "1e2",
    "2147483647",
    "2147483648",
    "viele",
    "",
]
TYPES = ["Online", "Online", "Store", "online", "Store ", " ", ""]
STORED_AMOUNTS = [
    12.5,
    12.5,
    20.0,
    100.0,
    0.19,
    0.07,
    1.0,
    7.31,
    4732.17,
    1e30,
    1e-40,
    0.0,
    -5.25,
    math.nan,
    math.inf,
]
EMAILS = [
    *(f"buyer{i}@shop.example" for i in range(150)),
    " Buyer1@Shop.example ",
    "n/a",
    "@",
    "",
]
TELEPHONES = [
    *(f"+999 100 {i:03}" for i in range(900)),
    "(+999) 100/001",
    "12345",
    "keine",
    "",
]

START = datetime(2025, 3, 3, 23, tzinfo=timezone.utc)
TIMES = [
    START + timedelta(minutes=minutes)
    for minutes in (0, 0, 30, 60, 61, 1440, 1441, 5000)
]

_UPLOAD_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "line_no": pa.int32(), "line_text": pa.string()}
)
_RECEIPT_VALUES = {
    "uniqueid": (pa.string(), EDGE_CASE_IDS),
    "till_no": (pa.int16(), [1, -32768]),
    "weight_kg": (pa.float32(), STORED_AMOUNTS),
    "paid": (pa.bool_(), [True, False]),
    "issued_at": (
        pa.timestamp("us", "UTC"),
        [*TIMES, datetime(2025, 4, 5, 16, 45, 0, 1, tzinfo=timezone.utc)],
    ),
    "due_date": (pa.date32(), [date(2025, 4, 2)]),
    "shipping_fee": (
        pa.decimal128(18, 2),
        [Decimal("0.50"), Decimal("0.00"), Decimal("-1234567890123456.78")],
    ),
    "article_nos": (pa.list_(pa.int32()), [[], [1, 2], [None]]),
    "shipment": (
        pa.struct({"carrier": pa.string(), "parcels": pa.int32()}),
        [{"carrier": None, "parcels": None}, {"carrier": 'Kürier "X"\\', "parcels": 2}],
    ),
    "barcode": (pa.binary(), [b"", b"\x00\xff"]),
    "remark": (pa.string(), ["", "NULL", "it's\n😀"]),
}


class _RowGenerator:
    def __init__(self, rows: int, mostly_complete: bool) -> None:
        self.rows = rows
        self.mostly_complete = mostly_complete
        self.random = random.Random(7)
        self.ids = [
            *EDGE_CASE_IDS,
            *(str(uuid.UUID(int=self.random.getrandbits(128))) for _ in range(rows)),
        ]

    def pick(self, values: list) -> object:
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def any_id(self) -> str | None:
        return (
            EXAMPLE_ID
            if self.random.random() < 1 / 3
            else self.pick([*EDGE_CASE_IDS, *self.ids[-80:]])
        )

    def record(self) -> dict:
        values_by_column = {
            "firstname": FIRST_NAMES,
            "lastname": LAST_NAMES,
            "addresszipcity": ADDRESSES,
            "birthday": BIRTHDAYS,
            "stuckzahl": QUANTITIES,
            "purchasetype": TYPES,
            "telephone": TELEPHONES,
            "email": EMAILS,
            **dict.fromkeys(AMOUNT_FIELDS, AMOUNTS),
        }
        return {
            "uniqueid": self.any_id(),
            **{name: self.pick(values) for name, values in values_by_column.items()},
        }

    def records(self) -> list[dict]:
        generated = []
        while len(generated) < self.rows:
            record = self.record()
            generated += [
                record,
                record,
                {**record, "price": "12.50"},
                {**record, "price": "125e-1"},
            ][: self.random.choice([1, 1, 2, 4])]
        return generated

    def raw_purchases(self) -> list[dict]:
        if not self.mostly_complete:
            return self.records()
        return [
            {
                **row,
                "uniqueid": key,
                "firstname": row["firstname"] or "Ada",
                "lastname": row["lastname"] or "Lind",
            }
            for row, key in zip(self.records(), self.ids)
        ]

    def silver_purchases(self) -> list[dict]:
        return [
            {
                **self.record(),
                **{name: self.pick(STORED_AMOUNTS) for name in AMOUNT_FIELDS},
                "uniqueid": key,
                "firstname": self.random.choice(FIRST_NAMES),
                "lastname": self.random.choice(LAST_NAMES),
                "birthday": self.pick(
                    [
                        date(1990, 2, 3),
                        date(1999, 12, 31),
                        date(2071, 1, 1),
                        date(1000, 1, 1),
                    ]
                ),
                "stuckzahl": self.pick([1, 3, 0, -3, 2**31 - 1]),
                "zip": self.pick(
                    ["01067", "1067", "50667", "", str(self.random.randrange(200))]
                ),
                "city": self.pick(CITIES),
            }
            for key in self.ids[: self.rows]
        ]

    def purchase_feed(self) -> list[dict]:
        feed, changed_at = [], START
        for record_id, record in enumerate(self.records()):
            changed_at = changed_at if self.random.random() < 0.7 else self.pick(TIMES)
            row = {
                **record,
                "record_id": record_id,
                "delivery_id": self.random.choice([0, self.random.randrange(60)]),
                "changed_at": changed_at,
                "received_at": self.random.choice(TIMES),
            }
            feed += [row] * self.random.choice([1, 1, 1, 3])
        self.random.shuffle(feed)
        return feed

    def lookup_requests(self) -> list[dict]:
        return [
            {
                "request_id": request_id,
                "requested_at": self.random.choice(TIMES),
                "unique_id": self.random.choice([None, self.any_id()]),
                "lastname": self.random.choice(
                    [None, self.pick(LOOKUP_NAMES), self.pick(LOOKUP_NAMES)]
                ),
            }
            for request_id in range(self.rows)
        ]

    def upload_lines(self) -> list[dict]:
        declared = list(DECLARED_FIELDS)
        layouts = [
            declared,
            [*declared, "telephone", "email"],
            [*declared[:3], "telephone", *declared[3:]],
            declared[::-1],
            [name for name in declared if name != "salestax"],
            ["price", *declared, "a,b"],
            ["note"],
        ]
        files = [self.csv_file(columns) for columns in layouts] + [
            ["", " \t"],
            [",".join(declared)],
        ]
        return [
            {"file_id": file_id, "line_no": 2 * line_no, "line_text": line}
            for file_id, lines in enumerate(files if self.rows else [], start=-1)
            for line_no, line in reversed(list(enumerate(lines)))
        ]

    def csv_file(self, columns: list[str]) -> list[str]:
        def format_line(fields: list) -> str:
            buffer = io.StringIO()
            quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(fields)
            return buffer.getvalue().replace("\r", "").replace("\n", "")

        header = format_line(
            [self.random.choice([name, name.upper(), f" {name} "]) for name in columns]
        )
        lines = ["", "  "][: self.random.randrange(3)] + [header]
        for _ in range(self.rows // 8):
            record = self.record()
            fields = [record.get(name) for name in columns]
            variants = [fields, fields, fields[:3], [*fields, "", "x"]]
            lines.append(
                self.random.choice(
                    [*map(format_line, variants), header, "", " ", "," * 13]
                )
            )
        return lines

    def receipts(self) -> list[dict]:
        return [
            {
                "receipt_id": receipt_id,
                **{
                    name: self.pick(values)
                    for name, (_, values) in _RECEIPT_VALUES.items()
                },
            }
            for receipt_id in range(self.rows)
        ]


def write_edge_case_tables(
    output_dir: Path, rows: int, mostly_complete: bool = False
) -> str:
    """Write all six tables with about ``rows`` rows each. ``mostly_complete`` lets the export pass the quality gate."""
    generator = _RowGenerator(rows, mostly_complete)
    schemas = {
        "raw_purchases": to_arrow_schema(EXPORT_SCHEMA),
        "silver_purchases": to_arrow_schema(SILVER_SCHEMA),
        "purchase_feed": to_arrow_schema(FEED_SCHEMA),
        "lookup_requests": to_arrow_schema(REQUEST_SCHEMA),
        "upload_lines": _UPLOAD_SCHEMA,
        "receipts": pa.schema(
            {"receipt_id": pa.int64()}
            | {name: dtype for name, (dtype, _) in _RECEIPT_VALUES.items()}
        ),
    }
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(getattr(generator, name)(), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)
