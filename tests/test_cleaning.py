import logging
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartlens.functions.times import elapsed_days, parse_time
from cartlens.operators import cleaning, columns, profiling
from cartlens.queries.cleaning import clean_orders
from cartlens.queries.quality import validate_timestamps
from tests.awkward import INVALID_TIMESTAMPS
from tests.support import assert_rows_equal, column, table


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid_timestamps = ["2024-02-29 23:59:59", "2024-03-10 02:30:00"]
    inputs = [*valid_timestamps, *INVALID_TIMESTAMPS, "0000-01-01 00:00:00", None]
    parsed_df = table(spark, "text string", *zip(inputs)).select(
        "text", parse_time(F.col("text"))
    )
    assert_rows_equal(
        parsed_df.dropna(),
        [(text, datetime.fromisoformat(text)) for text in valid_timestamps],
    )


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1), 0),
        (datetime(2024, 1, 1, 3), datetime(2024, 1, 1, 1), -1),
        (datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12), 1),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30), 1),
        (datetime(2024, 1, 1), None, None),
    ],
)
def test_elapsed_days_rounds_down_and_ignores_dst(spark, start, end, days):
    df = table(spark, "start timestamp_ntz, end timestamp_ntz", (start, end))
    assert_rows_equal(df.select(elapsed_days(F.col("start"), F.col("end"))), [(days,)])


def test_strict_parsing_raises_on_invalid_timestamps_but_allows_nulls(spark):
    def parse(text):
        return cleaning.parse_timestamps(
            table(spark, "at string", (text,)), ["at"], strict=True
        )

    assert_rows_equal(parse(None), [(None,)])
    with pytest.raises(PySparkException, match="Unreadable time in at: soon"):
        parse("soon").collect()


def test_fill_median_preserves_fractional_median(spark):
    imputed_df = cleaning.fill_median(
        table(spark, "x int", *zip([1, 2, 3, 4, None])), ["x"]
    )
    assert column(imputed_df, "x") == [1, 2, 2.5, 3, 4]


def test_only_undefined_zero_payments_are_dropped(spark):
    valid_rows = [
        ("not_defined", Decimal(5)),
        ("not_defined", None),
        ("voucher", 0),
        (None, 0),
    ]
    schema = "payment_type string, payment_value decimal(18,2)"
    payments_df = table(spark, schema, ("not_defined", 0), *valid_rows)
    assert_rows_equal(cleaning.drop_undefined_payments(payments_df), valid_rows)
    assert_rows_equal(
        cleaning.filter_equals(payments_df, "payment_type", None), [(None, 0)]
    )


def test_duplicate_detection_treats_nulls_as_equal(spark):
    duplicates_df = table(spark, "a int, b int", *[(1, None)] * 3)
    assert_rows_equal(cleaning.drop_duplicate_rows(duplicates_df), [(1, None)])
    assert_rows_equal(profiling.duplicate_count(duplicates_df), [(3, 1, 2, 3)])
    assert_rows_equal(profiling.null_counts(duplicates_df), [("a", 0), ("b", 3)])
    assert_rows_equal(profiling.table_shape(duplicates_df), [(3, 2)])


def test_columns_are_normalized_and_projected(spark):
    df = columns.normalize_column_names(
        table(spark, "` Order  Id ` int, B int, c int", (1, 2, 3))
    )
    assert df.columns == ["order__id", "b", "c"]
    assert columns.project_columns(df, ["c", "b"], ["b"], {"c": "d"}).columns == ["d"]


def test_clean_orders_warns_on_invalid_timestamps(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        clean_orders(spark, awkward_dir)
    assert "shop_orders.order_approved_at has" in caplog.text


def test_all_invalid_timestamps_are_quarantined(spark, awkward_dir, outputs):
    report_df = validate_timestamps(spark, awkward_dir, outputs.root)
    quarantined_df = spark.read.parquet(outputs.quarantine("unreadable_times"))
    assert_rows_equal(
        quarantined_df.groupBy("table_name", "column_name").count(),
        report_df.select("table_name", "column_name", "unreadable_rows").collect(),
    )
