import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.operators import outliers, quantiles
from tests.support import assert_rows_equal, column, table

NUMERIC_STRATEGIES = {
    "double": st.floats(allow_nan=False, allow_infinity=False)
    | st.floats(1, 1 + 1e-13),
    "bigint": st.integers(-(2**63), 2**63 - 1) | st.integers(2**62, 2**62 + 50),
    "decimal(18,2)": st.decimals(-(10**15), 10**15, places=2)
    | st.decimals(5000, 5001, places=2),
}


@pytest.mark.parametrize("data_type", NUMERIC_STRATEGIES)
@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_order_statistics_match_sorted_values(spark, data_type, data):
    values = data.draw(
        st.lists(NUMERIC_STRATEGIES[data_type], min_size=15, max_size=40)
    )
    df = table(spark, f"x {data_type}", (None,), *((value,) for value in values))
    stats = quantiles.order_statistics(df, ["x"], range)["x"]
    assert [stats.at[position] for position in range(stats.count)] == sorted(values)


def test_quantiles_interpolate_without_rounding(spark):
    rows = [(1, Decimal("0.01")), (2, Decimal("0.02")), (3, None), (4, None)]
    actual = quantiles.exact_quantiles(
        table(spark, "n int, x decimal(18,2)", *rows), ["n", "x"], [0.25]
    )
    assert actual == {"n": [Fraction(7, 4)], "x": [Fraction(125, 10_000)]}


def test_median_is_none_when_all_values_are_null_or_nan(spark):
    df = table(spark, "x double, y double", (None, 1.0), (float("nan"), 2.0))
    assert quantiles.exact_medians(df, ["x", "y"]) == {"x": None, "y": 1.5}


@pytest.mark.parametrize(
    ("values", "buckets"),
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
        ([1, 2, 3, 3, 5, 6, 7], [1, 1, 2, 2, 4, 5, 5]),
        ([None, 4, 4, 4], [None, 1, 1, 1]),
        ([9], [1]),
    ],
)
def test_equal_values_share_a_bucket(spark, values, buckets):
    df = table(spark, "x int", *((value,) for value in values))
    assert column(quantiles.quantile_bucket(df, "x"), "bucket", "x") == buckets
    reversed_df = quantiles.quantile_bucket(df, "x", reverse=True)
    assert column(reversed_df, "bucket", "x") == [
        bucket and 6 - bucket for bucket in buckets
    ]


def test_group_quantiles_match_numpy_on_skewed_data(spark, as_if_large):
    rng = random.Random(5)
    sizes = {"a": 900, "b": 1, "c": 2, "d": 31}
    groups = {
        name: [float(rng.randrange(400)) for _ in range(size)]
        for name, size in sizes.items()
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = (
        table(spark, "label string, x double", *rows, ("e", None))
        .groupBy("label", "x")
        .count()
    )
    result_df = quantiles.group_quantiles(
        counts_df, ["label"], "x", {"median": 0.5, "p90": 0.9}
    )
    expected = [
        (name, *np.quantile(values, [0.5, 0.9]).tolist())
        for name, values in groups.items()
    ]
    assert_rows_equal(result_df, [*expected, ("e", None, None)])


@pytest.mark.parametrize(("largest", "kept"), [("7.00", 5), ("7.01", 4)])
def test_iqr_filter_keeps_boundary_values_and_drops_nulls(spark, largest, kept):
    prices = [(Decimal(text),) for text in ("1", "2", "3", "4", largest)]
    assert (
        outliers.filter_iqr(
            table(spark, "x decimal(18,2)", *prices, (None,)), "x"
        ).count()
        == kept
    )


def test_approx_quartiles_are_within_rank_error(spark):
    count = 200_000
    df = spark.range(count, numPartitions=8).select(
        (F.col("id") * 7919 % count).alias("x")
    )
    report = outliers.approx_bounds_report(df, "x").first()
    assert report.value_count == report.rows_kept == count
    assert (report.q1, report.q3) == pytest.approx(
        (0.25 * count, 0.75 * count), abs=0.001 * count
    )


@pytest.mark.parametrize("slack", [0, 20])
def test_approx_keys_are_within_rank_tolerance(spark, slack):
    keys = sorted(
        {
            b"",
            b"\xff\x00",
            *(b"a" * n for n in range(6)),
            *(b"shared-%d" % n for n in range(900)),
        }
    )
    positions = [0, 3, 400, 401, len(keys) - 1]
    approx_keys = quantiles.approx_keys_at_positions(
        table(spark, "key binary", *zip(keys)), positions, slack
    )
    assert all(
        0 <= keys.index(key) - position <= slack
        for key, position in zip(approx_keys, positions, strict=True)
    )


def test_bin_edges_split_remaining_rows_evenly_after_frequent_value(spark):
    rows = [(0, 7, None)] * 90 + [(i, i % 2, None) for i in range(1, 10)]
    edges = quantiles.quantile_bin_edges(
        table(spark, "many int, few int, none int", *rows), ["many", "few", "none"], 4
    )
    assert edges == {"many": [0, 1, 4, 7], "few": [0, 1, 7], "none": []}


def test_close_values_get_separate_bins_at_low_cardinality(spark):
    rows = [(2022, 1.0)] + [(2023, 1 + 1e-12)] * 40 + [(2024, 1.001)] * 50
    edges = quantiles.quantile_bin_edges(
        table(spark, "year int, close double", *rows), ["year", "close"], 32
    )
    assert edges == {"year": [2022, 2023, 2024], "close": [1.0, 1 + 1e-12, 1.001]}


def test_close_values_are_split_when_count_exceeds_target_bin_size(spark):
    values = [0] * 900 + [1, 2, 3] + [1_000_000 + offset for offset in range(27)]
    edges = quantiles.quantile_bin_edges(
        table(spark, "value int", *zip(values)), ["value"], 4
    )
    assert edges == {"value": [0, 1, 1_000_007, 1_000_017]}
