"""Generate a small marketplace dataset covering the edge cases that exports may contain.

All data is synthetic, including the deliberately corrupted timestamps and files.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartlens import schemas
from cartlens.schemas import SCHEMAS

INVALID_TIMESTAMPS = [
    "",
    "pending",
    "0000-00-00 00:00:00",
    "2023-02-30 11:05:00",
    "2024-01-09 24:00:00",
    "2024-01-09 10:00:60",
    "2024-1-9 10:00:00",
    "2024-01-09T10:00:00",
    " 2024-01-09 10:00:00",
    "2024-01-09 10:00:00\n",
    "2024-01-09",
]
TEXTS = [
    "",
    " ",
    "NA",
    "plain",
    " padded ",
    'a, "quoted" word',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "ends with\r",
    "\n",
    "#hash",
    "tab\t",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f600",
    "\uff5e",
]
STATUSES = ["delivered"] * 6 + ["canceled", "shipped", "Delivered", "delivered ", ""]
STATES = ["SP"] * 4 + ["RJ", "sp", "\U0001f600", "\uff5e", ""]
CATEGORIES = [f"kind_{number}" for number in range(14)] + [
    "KIND_0",
    "kind_0 ",
    "unknown",
]

# A nonexistent and an ambiguous local time at New York's DST transitions.
_DST_TRANSITIONS = [datetime(2024, 3, 10, 2, 30), datetime(2023, 11, 5, 1, 30)]


class _RandomDataGenerator(random.Random):
    def or_null(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def pick(self, values):
        return self.or_null(self.choice(values))

    def skewed(self, values):
        """Return the first value with probability 1/3; otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def time_text(self, timestamp):
        return self.or_null(
            self.choice(INVALID_TIMESTAMPS) if self.random() < 0.06 else str(timestamp),
            0.05,
        )

    def amount(self):
        cents = self.choice([990, 1990, 1990, 4990, self.randrange(9000)])
        return self.or_null(
            Decimal(self.choice([cents] * 20 + [0, -cents, cents * 100])) / 100, 0.04
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_edge_case_exports(
    seed: int = 1, num_orders: int = 240
) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    order_ids = [
        f"{rng.choice('oO\u00f6\U0001f600\uff5e')}{i}" for i in range(num_orders)
    ]
    customer_unique_ids = [
        "",
        *(f"{rng.choice('pP\U0001f600\uff5e')}{i}" for i in range(num_orders // 2)),
    ]
    product_ids = [f"product-{i}" for i in range(60)]
    seller_ids = [f"seller-{i}" for i in range(12)]
    zip_prefixes = list(range(100, 112))

    def make_order_row(order_id):
        base_time = datetime(2022, 11, 1) + timedelta(hours=rng.randrange(0, 15_000, 6))
        purchased_at = rng.choice([base_time] * 12 + _DST_TRANSITIONS)
        event_times = [
            purchased_at + timedelta(hours=rng.randrange(-30, 500)) for _ in range(4)
        ]
        timestamps = [
            rng.time_text(timestamp) for timestamp in (purchased_at, *event_times)
        ]
        return (order_id, f"c-{order_id}", rng.pick(STATUSES), *timestamps)

    def make_review_row(order_id, review_no):
        texts = rng.pick(TEXTS), rng.or_null(rng.choice([*TEXTS, "long " * 9_000]), 0.3)
        timestamps = [rng.time_text(rng.choice(_DST_TRANSITIONS)) for _ in range(2)]
        return (
            f"review-{review_no}",
            order_id,
            rng.pick([1, 2, 3, 4, 5]),
            *texts,
            *timestamps,
        )

    def make_child_keys(counts, first_order_count):
        """Return (order id, sequence number) keys, with a fixed count for the first order and two orphans."""
        sizes = {order_id: rng.choice(counts) for order_id in order_ids}
        sizes |= {order_ids[0]: first_order_count, "unknown-order": 2}
        return [
            (order_id, n)
            for order_id, size in sizes.items()
            for n in range(1, size + 1)
        ]

    def make_address():
        return (
            rng.or_null(rng.skewed([*zip_prefixes, 999])),
            rng.pick(TEXTS),
            rng.pick(STATES),
        )

    def make_coordinate(center):
        return rng.pick([round(center + rng.uniform(-9, 9), 1)] * 10 + [200.0, -90.0])

    shipping_deadline = datetime(2023, 9, 1)
    return {
        schemas.ORDERS: rng.with_copies(
            [make_order_row(order_id) for order_id in order_ids]
        ),
        schemas.ITEMS: rng.with_copies(
            [
                (
                    *key,
                    rng.skewed(product_ids),
                    rng.skewed(seller_ids),
                    rng.time_text(shipping_deadline),
                )
                + (rng.amount(), rng.amount())
                for key in make_child_keys([0, 1, 1, 1, 2, 3, 5], first_order_count=200)
            ]
        ),
        schemas.PAYMENTS: rng.with_copies(
            [
                (
                    *key,
                    rng.pick(
                        ["credit_card", "voucher", "not_defined", "Not_Defined", ""]
                    ),
                )
                + (rng.pick([0, 1, 2, 10]), rng.amount())
                for key in make_child_keys([0, 1, 1, 1, 1, 1, 2], first_order_count=3)
            ]
        ),
        schemas.CUSTOMERS: [
            (f"c-{o}", rng.skewed(customer_unique_ids), *make_address())
            for o in order_ids[:-8]
        ],
        schemas.REVIEWS: [
            make_review_row(*key)
            for key in make_child_keys([0, 1, 1, 1, 2, 3], first_order_count=1)
        ],
        schemas.PRODUCTS: [
            (product_id, rng.pick(CATEGORIES))
            + tuple(rng.or_null(float(rng.randrange(9)), 0.04) for _ in range(7))
            for product_id in product_ids[:-3]
        ],
        schemas.TRANSLATIONS: [
            (f"kind_{n}", f"English {min(n, 11)}") for n in range(13)
        ]
        + [("unknown", "Mystery"), ("unused", "Spare"), ("unused too", "Spare")],
        schemas.SELLERS: [
            (seller_id, *make_address()) for seller_id in seller_ids[:-1]
        ],
        schemas.GEOLOCATION: rng.with_copies(
            [
                (
                    rng.skewed(zip_prefixes),
                    make_coordinate(-20),
                    make_coordinate(-45),
                    *make_address()[1:],
                )
                for _ in range(300)
            ]
        ),
        schemas.LANDING_FILES: _generate_landing_files(
            rng,
            {
                "orders": (
                    schemas.ORDERS,
                    lambda: make_order_row(rng.skewed([*order_ids, "new"])),
                ),
                "reviews": (
                    schemas.REVIEWS,
                    lambda: make_review_row(rng.pick(order_ids), 9),
                ),
            },
        ),
    }


def _generate_landing_files(rng: _RandomDataGenerator, file_types: dict) -> list[tuple]:
    def maybe_corrupt(row):
        fields = [
            rng.choice(["", "NA", "N/A", "NULL", "NaN"]) if v is None else v
            for v in row
        ]
        return rng.choice(
            [fields] * 12 + [fields[1:], [*fields, "x"], ["06"] * len(fields)]
        )

    file_contents = {
        "orders_blank.csv": "",
        "orders_gaps.csv": "\ufeff\r\n\n",
        "stock_1.csv": "SKU,Units,units,Weight,Note\n1,-3,x,2.5,\n2,NA,y,1234567890123456789,NULL\n3",
        "stock.2.csv": "sku,units\n1.,\u0663\n",
        "notes_1.txt": "hello",
    }
    for file_no in range(40):
        file_type = rng.choice(["orders", "orders", "reviews"])
        table, make_row = file_types[file_type]
        indices = rng.sample(range(len(SCHEMAS[table])), len(SCHEMAS[table]))
        indices = rng.choice(
            [indices] * 8 + [indices[1:], [*indices, indices[0]], [-1, *indices]]
        )
        header = [[*SCHEMAS[table].names, "extra"][i] for i in indices]
        header = rng.choice(
            [header, [f" {column.replace('_', ' ').title()} " for column in header]]
        )
        rows = [[*make_row(), "more"] for _ in range(rng.randrange(12))]
        line_end = rng.choice(["\n", "\r\n"])
        lines = [
            _format_csv_line(rng, header),
            *(
                _format_csv_line(rng, maybe_corrupt([r[i] for i in indices]))
                for r in rows
            ),
        ]
        text = rng.choice(["", "\ufeff"]) + rng.choice([line_end, line_end * 2]).join(
            lines
        )
        suffix = rng.choice([".csv"] * 10 + [".CSV", ".csv.tmp"])
        file_contents[f"{file_type}_{file_no}{suffix}"] = text + rng.choice(
            ["", line_end]
        )
    return [
        (name, datetime(2024, 9, rng.randrange(1, 6)), text)
        for name, text in file_contents.items()
    ]


def _format_csv_line(rng: _RandomDataGenerator, fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n")


def write_rows(table: str, rows: list[tuple], path: Path) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_exports(exports: dict[str, list[tuple]], exports_dir: Path) -> str:
    """Write every export table as Parquet. Tables missing from ``exports`` are written empty."""
    for table in SCHEMAS:
        write_rows(table, exports.get(table, []), exports_dir / f"{table}.parquet")
    return str(exports_dir)


def write_csv(
    table: str, rows: list[tuple], path: Path, reverse_columns: bool = False
) -> None:
    """Write rows in the upstream CSV format, with quoted strings and nulls as empty fields."""
    step = -1 if reverse_columns else 1
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
        writer.writerows(row[::step] for row in [SCHEMAS[table].names, *rows])
