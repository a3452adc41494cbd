"""Join a stream of payments to a stream of approved orders.

Spark cannot split a skewed key in a stream-stream join. Instead, the streaming state holds only the
deduplication keys, each row is stored once, and every micro-batch is matched using batch joins.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.operators.cleaning import (
    approved_orders,
    drop_duplicate_rows,
    drop_undefined_payments,
)
from cartlens.plans.publishing import Outputs
from cartlens.runtime import checkpoint
from cartlens.schemas import PAYMENT_KEY, PAYMENTS, PURCHASED_AT, SCHEMAS
from cartlens.streaming.by_order import RowsByOrder
from cartlens.streaming.running import read_batches, start_stream, write_batch

_ORDER_DETAILS = ["customer_id", PURCHASED_AT]
_PAYMENT_COLUMNS = SCHEMAS[PAYMENTS].names


class OrderPayments:
    """Emit each valid payment of an approved order once. Unmatched rows are buffered indefinitely."""

    _NAME = "order_payments"

    def __init__(self, spark: SparkSession, outputs: Outputs):
        self._spark = spark
        self._outputs = outputs

    def start(
        self, orders: DataFrame, payments: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume joining the raw order and payment streams."""
        orders = approved_orders(orders).select("order_id", *_ORDER_DETAILS)
        state_dir = self._outputs.stream_state(self._NAME)
        match_batch = partial(
            self._match,
            RowsByOrder(orders, f"{state_dir}/known_orders"),
            RowsByOrder(payments, f"{state_dir}/early_payments"),
        )
        # After the union, order rows are identified by a null payment_sequential.
        events = drop_undefined_payments(payments).unionByName(
            orders, allowMissingColumns=True
        )
        writer = drop_duplicate_rows(events, PAYMENT_KEY).writeStream.foreachBatch(
            match_batch
        )
        return start_stream(self._spark, writer, state_dir, interval)

    def read(self) -> DataFrame:
        """Return the matched payments from all completed batches."""
        return read_batches(self._spark, self._outputs.table(self._NAME))

    def _match(
        self,
        order_store: RowsByOrder,
        payment_buffer: RowsByOrder,
        batch: DataFrame,
        batch_id: int,
    ) -> None:
        """Join payments to known orders, buffering unmatched payments until their order arrives."""
        batch = checkpoint(batch)
        orders = batch.filter(F.isnull("payment_sequential")).select(
            "order_id", *_ORDER_DETAILS
        )
        payments = batch.filter(F.isnotnull("payment_sequential")).select(
            _PAYMENT_COLUMNS
        )
        order_store.add(orders, batch_id)
        joined = checkpoint(
            order_store.near(payments).join(payments, "order_id", "right")
        )
        has_order = F.isnotnull("customer_id")
        matches = joined.filter(has_order).unionByName(
            payment_buffer.near(orders).join(orders, "order_id")
        )
        matches = matches.select(*_PAYMENT_COLUMNS, *_ORDER_DETAILS)
        write_batch(matches, self._outputs.table(self._NAME), batch_id)
        payment_buffer.add(joined.filter(~has_order), batch_id)
