import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cartlens.operators.landing import (
    ORDER_FILES,
    REVIEW_FILES,
    build_file_ledger,
    parse_records,
)
from cartlens.plans.ingest import ingest_files, update_ledger
from cartlens.queries import landing
from cartlens.schemas import LANDING_FILES, REVIEWS, SCHEMAS
from cartlens.sources.parquet import ParquetExports
from tests import landing_by_hand as by_hand
from tests.support import assert_rows_equal, column, data_dir, make_export_df

REVIEW_HEADER = ",".join(SCHEMAS[REVIEWS].names)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.01") if request.param == "sample" else awkward_dir


def make_review_file_df(spark, body):
    text = f"{REVIEW_HEADER}\n{body}"
    row = {
        "file_name": "reviews_1.csv",
        "written_at": datetime(2024, 9, 1),
        "file_text": text,
    }
    return make_export_df(spark, LANDING_FILES, row)


def test_ledger_matches_reference_csv_parser(spark, folder):
    expected = []
    for file_name, _, text in by_hand.read_rows(folder, LANDING_FILES):
        header, records = by_hand.split(text)
        status = by_hand.expected_file_verdict(file_name, header)
        counts = len(records), sum(len(record) != len(header) for record in records)
        expected.append(
            (file_name, status, *(counts if status == "accepted" else (None, None)))
        )
    assert_rows_equal(landing.landing_file_ledger(spark, folder), expected)


def test_order_records_match_reference_csv_parser(spark, folder):
    assert_rows_equal(
        landing.ingest_order_files(spark, folder),
        by_hand.expected_records(folder, "orders_"),
    )


def test_review_records_match_reference_csv_parser(spark, folder):
    expected = [
        (*record[:2], *record[3:])
        for record in by_hand.expected_records(folder, "reviews_")
    ]
    assert_rows_equal(landing.ingest_review_files(spark, folder), expected)


def test_inferred_types_match_full_scan(spark, folder):
    type_patterns = {
        "empty": "(?!)",
        "bigint": "-?[0-9]{1,18}",
        "double": r"-?[0-9]+(\.[0-9]+)?",
    }
    type_counts = Counter()
    for file_name, _, text in by_hand.read_rows(folder, LANDING_FILES):
        header, records = by_hand.split(text)
        for field in set(header or []) if file_name.endswith(".csv") else ():
            values = {
                record[header.index(field)]
                for record in records
                if len(record) == len(header)
            }
            values -= by_hand.NULL_MARKERS
            matching_types = (
                dtype
                for dtype, regex in type_patterns.items()
                if all(re.fullmatch(regex, v) for v in values)
            )
            type_counts[
                re.split("[_.]", file_name)[0], field, next(matching_types, "string")
            ] += 1
    assert_rows_equal(
        landing.infer_csv_schemas(spark, folder),
        [(*k, n) for k, n in type_counts.items()],
    )


def test_large_quoted_field_is_not_truncated(spark):
    message = 'say ""hi"",\r\n' * 100_000
    records_df = parse_records(
        make_review_file_df(spark, f'r,o,5,,"{message}",,'), REVIEW_FILES
    )
    assert column(records_df, "review_comment_message") == [message.replace('""', '"')]


@pytest.mark.parametrize("title", ['"never closed', 'in"side', '"closed"early', '"'])
def test_malformed_quotes_do_not_fail_the_job(spark, title):
    # The malformed record is synthetic test data.
    ledger_df = build_file_ledger(
        make_review_file_df(spark, f"r,o,5,{title},,,\nr2,o,5,,,,")
    )
    assert_rows_equal(ledger_df, [("reviews_1.csv", "accepted", 2, 0)])


def test_file_ingestion_is_idempotent(spark, awkward_dir, outputs):
    files_df = ParquetExports(spark, awkward_dir)[LANDING_FILES]
    for batch_df in (files_df.filter(F.day("written_at") < 3), files_df, files_df):
        records_df = ingest_files(batch_df, ORDER_FILES, outputs)
        ledger_df = update_ledger(batch_df, outputs)
    assert_rows_equal(records_df, by_hand.expected_records(awkward_dir, "orders_"))
    assert column(ledger_df, "file_name") == column(files_df, "file_name")


def test_invalid_records_are_quarantined(spark, awkward_dir, outputs):
    ingest_files(
        ParquetExports(spark, awkward_dir)[LANDING_FILES], REVIEW_FILES, outputs
    )

    def read_error_codes(state):
        partition_df = spark.read.parquet(
            outputs.table(f"order_reviews_records/state={state}")
        )
        return set(column(partition_df, "problem"))

    assert read_error_codes("valid") == {None}
    assert read_error_codes("quarantined") == {
        "ragged",
        "missing_key",
        "bad_score",
        "bad_time",
    }


def test_ingestion_recovers_from_partial_write(spark, awkward_dir, outputs):
    files_df = ParquetExports(spark, awkward_dir)[LANDING_FILES]
    partial_df = parse_records(files_df, ORDER_FILES).filter(
        "problem IS NULL AND record_no < 3"
    )
    partial_df.write.parquet(outputs.table("shop_orders_records/state=valid"))
    assert_rows_equal(
        ingest_files(files_df, ORDER_FILES, outputs),
        by_hand.expected_records(awkward_dir, "orders_"),
    )
