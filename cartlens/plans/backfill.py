"""Point-in-time backfill of monthly reports, using only orders purchased by each month's end."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import cleaning, joins, rfm
from cartlens.operators.features import purchase_month
from cartlens.operators.insights import insight_facts
from cartlens.operators.ordering import with_global_row_number
from cartlens.operators.outliers import compute_iqr_bounds
from cartlens.operators.spreading import prepare_for_skew_join
from cartlens.plans import publishing
from cartlens.plans.publishing import Outputs
from cartlens.plans.tables import RefreshTables
from cartlens.runtime import checkpoint, map_concurrently, union_all
from cartlens.schemas import (
    ENGLISH_CATEGORY,
    ITEM_KEY,
    ITEMS,
    ORDERS,
    PAYMENT_KEY,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from cartlens.sources.files import scratch_folder
from cartlens.sources.parquet import replace_table
from cartlens.sources.reports import PERIOD

_MONTH = "year_month"
_ORDER_COLUMNS = (
    "order_id",
    "order_status",
    "order_month",
    PURCHASED_AT,
    "delivery_time",
)
_REPORTED_COLUMNS = (
    *_ORDER_COLUMNS,
    CUSTOMER_UNIQUE_ID,
    "customer_state",
    ENGLISH_CATEGORY,
    "price",
    "payment_value",
)
_MAX_CONCURRENT_PERIODS = 6


def backfill_reports(
    spark: SparkSession, exports: Mapping[str, DataFrame], outputs: Outputs
) -> DataFrame:
    """Write facts and chart data for every month with an approved order, and return the facts.

    Outlier bounds, recency and score thresholds are computed per period, so later purchases never
    affect earlier reports. A rerun overwrites only these periods.

    The exports are joined once, before outlier filtering, and written sorted by month. Each period's
    master table is then a filter that is pushed down to the scan. Payments are also deduplicated
    once, and the IDs used for grouping and sorting are replaced with numeric surrogate keys.
    """
    tables = RefreshTables(spark, exports)
    periods = sorted(
        month
        for [month] in tables.orders.select(purchase_month())
        .dropna()
        .distinct()
        .collect()
    )
    with scratch_folder(spark, "backfill") as scratch_dir:
        monthly_inputs = _build_monthly_inputs(tables)
        monthly_inputs["lines"] = _with_surrogate_keys(
            replace_table(monthly_inputs["lines"], f"{scratch_dir}/joined")
        )
        lines, prices, payments, valid_payments = map_concurrently(
            spark,
            lambda name: _write_sorted_by_month(
                monthly_inputs[name], f"{scratch_dir}/{name}"
            ),
            monthly_inputs,
        ).values()

        def publish_period(period: str) -> DataFrame:
            as_of_filter = F.col(_MONTH) <= period
            price_in_bounds = compute_iqr_bounds(
                prices.filter(as_of_filter), "price"
            ).keeps("price")
            payment_in_bounds = compute_iqr_bounds(
                payments.filter(as_of_filter), "payment_value"
            ).keeps("payment_value")
            master = lines.filter(as_of_filter & price_in_bounds & payment_in_bounds)
            segments = rfm.rfm_segments(master)
            period_payments = valid_payments.filter(as_of_filter & payment_in_bounds)
            publishing.publish_chart_data(
                master, segments, period_payments, outputs, period
            )
            facts = publishing.publish_facts(master, segments, outputs, period)
            return _with_row_count(facts, master.count())

        if periods:
            return union_all(
                map_concurrently(
                    spark, publish_period, periods, _MAX_CONCURRENT_PERIODS
                ).values()
            )
        empty_facts = (
            insight_facts(lines, rfm.rfm_segments(lines))
            .withColumn(PERIOD, F.lit(""))
            .limit(0)
        )
        return checkpoint(_with_row_count(empty_facts, 0))


def _build_monthly_inputs(tables: RefreshTables) -> dict[str, DataFrame]:
    """Return master lines, raw prices, and raw and valid payments, each with its purchase month."""
    items = tables.exports[ITEMS]
    payments = tables.exports[PAYMENTS]
    orders = cleaning.parse_timestamps(tables.exports[ORDERS], [PURCHASED_AT])
    order_months = prepare_for_skew_join(
        orders.select("order_id", purchase_month()).dropna().distinct(), "order_id"
    )
    inputs = joins.MasterInputs(
        tables.orders,
        cleaning.drop_duplicate_rows(items, ITEM_KEY),
        _filter_valid_payments(payments),
        tables.customers,
        tables.products,
        tables.sellers,
        tables.reviews,
    )
    return {
        "lines": joins.build_master(inputs).select(
            *_REPORTED_COLUMNS, purchase_month()
        ),
        "prices": items.select("order_id", "price").join(order_months, "order_id"),
        "payments": payments.select("order_id", "payment_value").join(
            order_months, "order_id"
        ),
        "usable": inputs.payments.select(
            "order_id", "payment_type", "payment_value"
        ).join(order_months, "order_id"),
    }


def _with_surrogate_keys(lines: DataFrame) -> DataFrame:
    """Replace order and customer IDs with numeric keys that preserve sort order and tie-breaking."""
    keyed_lines = lines
    for key in ("order_id", CUSTOMER_UNIQUE_ID):
        key_mapping = with_global_row_number(
            lines.select(key).distinct(), [key], "number"
        )
        keyed_lines = (
            keyed_lines.join(key_mapping, key, "left")
            .drop(key)
            .withColumnRenamed("number", key)
        )
    return keyed_lines


def _write_sorted_by_month(df: DataFrame, path: str) -> DataFrame:
    return replace_table(df.orderBy(_MONTH, "order_id"), path)


def _filter_valid_payments(payments: DataFrame) -> DataFrame:
    return cleaning.drop_duplicate_rows(
        cleaning.drop_undefined_payments(payments), PAYMENT_KEY
    )


def _with_row_count(facts: DataFrame, master_row_count: int) -> DataFrame:
    count_col = F.lit(master_row_count).cast("long").alias("master_rows")
    return facts.select(PERIOD, count_col, *facts.drop(PERIOD).columns)
