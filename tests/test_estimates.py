import math

import pandas as pd
import pytest

from cartlens.ml.forecast import backtest_forecast
from cartlens.queries import quality, sales
from cartlens.queries.sql import load_statement
from tests.support import assert_rows_equal, connect, data_dir, table

DEMAND_SCHEMA = "category string, month int, units bigint, revenue decimal(28,2)"


def test_approx_distinct_customers_is_within_tolerance_with_exact_order_counts(
    spark, exports_dir
):
    exact = connect(exports_dir).sql(load_statement("distinct_buyers")).fetchall()
    estimated = {
        row[:3]: row[3]
        for row in sales.approx_distinct_customers(spark, exports_dir).collect()
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_approx_outlier_bounds_use_quartiles_within_rank_error(spark, exports_dir):
    source_tables = {"price": "order_items", "payment_value": "order_payments"}
    for report in quality.approx_outlier_bounds(spark, exports_dir).collect():
        query = (
            f"SELECT {report.measure}::DOUBLE FROM {source_tables.pop(report.measure)}"
        )
        values = sorted(
            x for [x] in connect(exports_dir).sql(query).fetchall() if x is not None
        )
        count = len(values)
        for quantile, estimate in ((0.25, report.q1), (0.75, report.q3)):
            min_rank = math.floor((quantile - 0.001) * count - 1)
            max_rank = math.ceil((quantile + 0.001) * count + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
        assert report.value_count == count
        assert report.upper_bound == pytest.approx(
            report.q3 + 1.5 * (report.q3 - report.q1)
        )
        assert report.rows_kept == sum(
            report.lower_bound <= x <= report.upper_bound for x in values
        )
    assert not source_tables


def test_estimates_handle_empty_exports(spark, empty_dir):
    empty_stats = (0, None, None, None, None, 0)
    bounds_df = quality.approx_outlier_bounds(spark, empty_dir)
    assert_rows_equal(
        bounds_df, [("price", *empty_stats), ("payment_value", *empty_stats)]
    )
    assert_rows_equal(sales.approx_distinct_customers(spark, empty_dir), [])
    assert_rows_equal(sales.forecast_category_demand(spark, empty_dir), [])


def test_forecast_outperforms_category_mean_baseline(spark):
    input_dir = data_dir("sf0.1")
    forecasts = sales.forecast_category_demand(spark, input_dir).toPandas()
    history = sales.category_demand_trend(spark, input_dir).toPandas()
    assert len(forecasts) == 3 * history["category"].nunique()
    train = history[history["year_month"] < forecasts["year_month"].min()]
    for metric in ("units", "revenue"):
        actual = forecasts[metric].astype(float)
        baseline = forecasts["category"].map(
            train[metric].astype(float).groupby(train["category"]).mean()
        )
        assert (forecasts[f"forecast_{metric}"] - actual).abs().sum() < (
            baseline - actual
        ).abs().sum() / 2


def test_demand_outlook_covers_next_three_months(spark, exports_dir):
    trend = connect(exports_dir).sql(load_statement("category_demand_trend")).fetchall()
    last_month = pd.Period(max(row[1] for row in trend))
    expected = {
        (row[0], str(last_month + horizon)) for row in trend for horizon in (1, 2, 3)
    }
    outlook_df = sales.demand_outlook(spark, exports_dir).where(
        "forecast_units >= 0 AND forecast_revenue >= 0"
    )
    assert_rows_equal(outlook_df.select("category", "year_month"), expected)


def test_holdout_months_do_not_leak_into_forecast(spark):
    def run_backtest(holdout_units):
        units = [10, 20, 30, 40, *holdout_units]
        rows = [("toys", 24_000 + month, n, 2 * n) for month, n in enumerate(units)]
        rows += [
            ("new", 24_000 + month, n * (month > 3), 0) for month, n in enumerate(units)
        ]
        return backtest_forecast(table(spark, DEMAND_SCHEMA, *rows)).drop(
            "year_month", "units", "revenue"
        )

    expected = [("toys", n, 2 * n) for n in (50.0, 60.0, 70.0)] + [
        ("new", 0.0, 0.0)
    ] * 3
    assert_rows_equal(run_backtest([0, 0, 1]), expected)
    assert_rows_equal(run_backtest([900, 5, 70]), expected)


@pytest.mark.parametrize(
    ("units", "expected"),
    [([5, 5, 5], []), ([8, 1, 1, 1], [8.0] * 3), ([90, 9, 1, 1, 1], [0.0] * 3)],
)
def test_backtest_handles_short_and_sharply_declining_series(spark, units, expected):
    demand_df = table(
        spark,
        DEMAND_SCHEMA,
        *(("toys", 24_000 + month, n, n) for month, n in enumerate(units)),
    )
    assert_rows_equal(
        backtest_forecast(demand_df).select("forecast_units"), zip(expected)
    )
