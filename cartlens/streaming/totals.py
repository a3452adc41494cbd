"""Running totals over streamed exports: orders per day, and revenue per month and state.

Both streams are deduplicated by key, so each micro-batch contains only new rows. Its aggregates are
added to the stored totals, using the batch id to make the merge idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.measures import money_sum
from cartlens.functions.times import parse_time
from cartlens.operators.cleaning import drop_duplicate_rows
from cartlens.operators.features import is_delivered, purchase_month
from cartlens.operators.outliers import Bounds
from cartlens.plans.publishing import Outputs
from cartlens.runtime import cached, run_concurrently
from cartlens.schemas import ITEM_KEY, ORDER_KEY, PURCHASED_AT
from cartlens.sources.merge_table import MergeTable
from cartlens.streaming.by_order import RowsByOrder
from cartlens.streaming.running import read_batches, start_stream, write_batch


def _create_totals_table(
    spark: SparkSession, path: str, key_columns: Sequence[str]
) -> MergeTable:
    """Create a table that sums non-key columns on merge. One bucket suffices at daily or monthly grain."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        measure_fields = [field for field in df.schema if field.name not in key_columns]
        return df.groupBy(*key_columns).agg(
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measure_fields
            )
        )

    return MergeTable(spark, path, key_columns, sum_by_key, buckets=1)


class DailyOrders:
    """Total, approved, delivered and canceled order counts per purchase day."""

    _NAME = "daily_orders"
    _KEY = ("purchase_day",)

    def __init__(self, spark: SparkSession, outputs: Outputs):
        self._spark = spark
        self._outputs = outputs
        self._counts = _create_totals_table(spark, outputs.table(self._NAME), self._KEY)

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume aggregating a stream of raw order rows."""
        writer = drop_duplicate_rows(orders, ORDER_KEY).writeStream.foreachBatch(
            self._add
        )
        return start_stream(
            self._spark, writer, self._outputs.stream_state(self._NAME), interval
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last completed batch."""
        return self._counts.read()

    def quarantined(self) -> DataFrame:
        """Return the orders quarantined for a missing or unparseable purchase timestamp."""
        return read_batches(self._spark, self._outputs.quarantine(self._NAME))

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        purchase_day = parse_time(F.col(PURCHASED_AT)).cast("date")
        with cached(batch) as orders:
            counts = (
                orders.groupBy(purchase_day.alias("purchase_day"))
                .agg(
                    F.count("*").alias("order_count"),
                    F.count(parse_time(F.col("order_approved_at"))).alias(
                        "approved_count"
                    ),
                    F.count_if(is_delivered()).alias("delivered_count"),
                    F.count_if(F.col("order_status") == "canceled").alias(
                        "canceled_count"
                    ),
                )
                .dropna(subset="purchase_day")
            )
            invalid_orders = orders.filter(purchase_day.isNull())
            run_concurrently(
                self._spark,
                lambda: write_batch(
                    invalid_orders, self._outputs.quarantine(self._NAME), batch_id
                ),
                lambda: self._counts.merge(batch_id, counts),
            )


class RegionalRevenue:
    """Item count, revenue and freight per purchase month and customer state.

    The cleaned ``customer_orders`` and the ``price_bounds`` are static while the query runs.
    """

    _NAME = "regional_revenue"
    _KEY = ("year_month", "customer_state")

    def __init__(
        self, customer_orders: DataFrame, price_bounds: Bounds, outputs: Outputs
    ):
        self._spark = customer_orders.sparkSession
        self._outputs = outputs
        self._price_bounds = price_bounds
        self._orders = RowsByOrder.holding(
            customer_orders.select(
                "order_id", purchase_month(), "customer_state"
            ).dropna()
        )
        self._totals = _create_totals_table(
            self._spark, outputs.table(self._NAME), self._KEY
        )

    def start(self, items: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume aggregating a stream of raw item rows."""
        writer = drop_duplicate_rows(items, ITEM_KEY).writeStream.foreachBatch(
            self._add
        )
        return start_stream(
            self._spark, writer, self._outputs.stream_state(self._NAME), interval
        )

    def read(self) -> DataFrame:
        """Return the totals as of the last completed batch."""
        return self._totals.read()

    def quarantined(self) -> DataFrame:
        """Return the items quarantined for a null or outlier price."""
        return read_batches(self._spark, self._outputs.quarantine(self._NAME))

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        price_in_bounds = self._price_bounds.keeps("price").eqNullSafe(True)
        with cached(batch) as items:
            totals = (
                self._orders.near(items)
                .join(items.filter(price_in_bounds), "order_id")
                .groupBy(*self._KEY)
                .agg(
                    F.count("*").alias("item_count"),
                    money_sum("price").alias("revenue"),
                    money_sum("freight_value").alias("freight"),
                )
            )
            outliers = items.filter(~price_in_bounds)
            run_concurrently(
                self._spark,
                lambda: write_batch(
                    outliers, self._outputs.quarantine(self._NAME), batch_id
                ),
                lambda: self._totals.merge(batch_id, totals),
            )
