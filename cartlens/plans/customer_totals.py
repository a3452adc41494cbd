"""Per-customer purchase totals, updated incrementally from batches of new order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import money_sum
from cartlens.plans.publishing import Outputs
from cartlens.schemas import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from cartlens.sources.merge_table import MergeTable


class CustomerTotals:
    """One row per customer with order count, line count, spend, and first and last purchase times."""

    def __init__(self, spark: SparkSession, outputs: Outputs):
        self._table = MergeTable(
            spark, outputs.table("customer_totals"), [CUSTOMER_UNIQUE_ID], self._add_up
        )

    def merge(self, lines: DataFrame, batch_id: str) -> bool:
        """Merge a batch of complete orders. Return False if ``batch_id`` was already merged.

        Every aggregate is a sum, min or max, so earlier batches are never reprocessed.
        """
        batch_totals = lines.groupBy(CUSTOMER_UNIQUE_ID).agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("line_count"),
            money_sum("price").alias("monetary"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
        return self._table.merge(batch_id, batch_totals)

    def read(self) -> DataFrame:
        """Return the totals across all merged batches."""
        return self._table.read()

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy(CUSTOMER_UNIQUE_ID).agg(
            F.sum("order_count").alias("order_count"),
            F.sum("line_count").alias("line_count"),
            money_sum("monetary").alias("monetary"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
