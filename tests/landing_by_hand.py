"""Reference landing file parser built on Python's csv module, used to verify the Spark parsers."""

import csv
import io
import re
from datetime import datetime

import pyarrow.parquet as pq

from cartlens.schemas import ORDERS, REVIEWS, SCHEMAS, TIME_COLUMNS

TABLE_BY_PREFIX = {"orders_": ORDERS, "reviews_": REVIEWS}
NULL_MARKERS = {"", "NA", "N/A", "NULL", "NaN"}


def read_rows(exports_dir, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{exports_dir}/{table}.parquet").to_pylist()
    ]


def read_time(text):
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text and len(text) == 19 else None


def split(text):
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]
    header = (
        [name.strip().lower().replace(" ", "_") for name in rows[0]] if rows else None
    )
    return header, rows[1:]


def expected_file_verdict(file_name, header):
    table = next(
        (
            table
            for prefix, table in TABLE_BY_PREFIX.items()
            if file_name.startswith(prefix)
        ),
        None,
    )
    if not file_name.endswith(".csv"):
        return "ignored"
    if table is None:
        return "unknown_kind"
    if header is None:
        return "empty"
    return (
        "accepted"
        if all(header.count(c) == 1 for c in SCHEMAS[table].names)
        else "bad_header"
    )


def expected_records(exports_dir, prefix):
    """Yield ``(file_name, record_no, written_at, *columns, problem)`` from accepted ``prefix`` files."""
    table = TABLE_BY_PREFIX[prefix]
    columns = SCHEMAS[table].names
    for file_name, written_at, text in read_rows(exports_dir, "landing_files"):
        header, rows = split(text)
        if (
            not file_name.startswith(prefix)
            or expected_file_verdict(file_name, header) != "accepted"
        ):
            continue
        for record_no, row in enumerate(rows, start=1):
            if len(row) != len(header):
                yield file_name, record_no, written_at, *[None] * len(columns), "ragged"
                continue
            raw = {
                c: None if (v := row[header.index(c)]) in NULL_MARKERS else v
                for c in columns
            }
            parsed = raw | {
                column: read_time(raw[column]) for column in TIME_COLUMNS[table]
            }
            if score := raw.get("review_score"):
                parsed["review_score"] = (
                    int(score) if re.fullmatch("[1-5]", score) else None
                )
            invalid_columns = [
                c for c in columns if raw[c] is not None and parsed[c] is None
            ]
            problems = {
                "missing_key": raw[columns[0]] is None or raw[columns[1]] is None,
                "bad_score": "review_score" in invalid_columns,
                "bad_time": bool(invalid_columns),
            }
            problem = next(
                (problem for problem, applies in problems.items() if applies), None
            )
            yield file_name, record_no, written_at, *parsed.values(), problem


def expected_order_versions(exports_dir):
    """Map each order id to its valid ``(written_at, file_name, record_no, row)`` versions, oldest first."""
    versions_by_order = {}
    for file_name, record_no, written_at, *row, problem in expected_records(
        exports_dir, "orders_"
    ):
        if problem is None:
            versions_by_order.setdefault(row[0], []).append(
                (written_at, file_name, record_no, tuple(row))
            )
    return {
        order_id: sorted(versions) for order_id, versions in versions_by_order.items()
    }


def expected_current_statuses(exports_dir):
    for order_id, versions in expected_order_versions(exports_dir).items():
        statuses = [row[2] for *_, row in versions]
        distinct_status_count = len(set(statuses) - {None})
        yield order_id, statuses[-1], versions[0][0], versions[-1][0], len(
            versions
        ), distinct_status_count


def expected_upserted_orders(exports_dir):
    existing_orders = {
        row[0]: (*row[:3], *map(read_time, row[3:]))
        for row in read_rows(exports_dir, ORDERS)
    }
    merged = {
        order_id: (*row, None, "unchanged") for order_id, row in existing_orders.items()
    }
    for order_id, [*_, (_, file_name, _, row)] in expected_order_versions(
        exports_dir
    ).items():
        change_type = "unchanged" if existing_orders.get(order_id) == row else "updated"
        merged[order_id] = (
            *row,
            file_name,
            change_type if order_id in existing_orders else "inserted",
        )
    return list(merged.values())
