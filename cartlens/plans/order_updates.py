"""Incremental updates to the order table and monthly revenue from landing files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.logic import any_of
from cartlens.functions.measures import money_sum
from cartlens.operators.cleaning import parse_timestamps
from cartlens.operators.features import is_delivered, purchase_month
from cartlens.operators.joins import order_lines
from cartlens.operators.landing import ORDER_FILES, parse_records, filter_valid_records
from cartlens.plans.ingest import FILE_KEY, filter_new_files
from cartlens.plans.publishing import Outputs
from cartlens.runtime import checkpoint
from cartlens.schemas import ORDER_KEY, ORDERS, PURCHASED_AT, SCHEMAS, TIME_COLUMNS
from cartlens.sources.files import Location
from cartlens.sources.merge_table import MergeTable
from cartlens.sources.parquet import append_new_rows, replace_partitions

_STATE = [column for column in SCHEMAS[ORDERS].names if column not in ORDER_KEY]

# Version columns: the highest version of an order is kept. All are null for rows from the export.
_VERSION = {
    "written_at": "timestamp_ntz",
    "source_file": "string",
    "record_no": "bigint",
}


class OrderTable:
    """The latest state of each order, regardless of file arrival order.

    Updated rows retain their original state in ``exported``. This distinguishes real changes from
    resent rows and allows the original values to be retracted from derived aggregates.
    """

    def __init__(self, spark: SparkSession, outputs: Outputs):
        self._table = MergeTable(
            spark, outputs.table("orders"), ORDER_KEY, self._latest_states
        )
        self._register_path = outputs.table("orders_merged_files")

    def load_export(self, orders: DataFrame) -> None:
        """Load the full export, including unapproved orders. No-op if already loaded."""
        null_version = {
            name: F.lit(None).cast(data_type) for name, data_type in _VERSION.items()
        }
        self._merge(
            "export",
            parse_timestamps(orders, TIME_COLUMNS[ORDERS]).withColumns(null_version),
        )

    def merge_files(self, files: DataFrame, batch_id: str) -> None:
        """Upsert valid records from order landing files. Reprocessing a file has no effect."""
        records = filter_valid_records(parse_records(files, ORDER_FILES))
        self._merge(
            f"files-{batch_id}", records.withColumnRenamed("file_name", "source_file")
        )

    def merge_new_files(self, files: DataFrame) -> None:
        """Parse and merge only unprocessed files, deriving the batch ID from their names.

        Files are marked as processed last, so the next call completes an interrupted merge.
        """
        new_files = filter_new_files(files, self._register_path)
        file_count, digest = new_files.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*FILE_KEY))
        ).first()
        if file_count:
            self.merge_files(new_files, f"{file_count}-{digest}")
            append_new_rows(new_files.select(FILE_KEY), self._register_path, FILE_KEY)

    def read(self) -> DataFrame:
        """Return every order with its ``source_file`` and merge ``outcome`` relative to the export."""
        outcome = (
            F.when(~self._differs_from_export(), "unchanged")
            .when(F.isnull("exported"), "inserted")
            .otherwise("updated")
        )
        return self._table.read().select(
            *ORDER_KEY, *_STATE, "source_file", outcome.alias("outcome")
        )

    def changes(self) -> DataFrame:
        """Return each changed order's current state (``sign`` 1) and exported state, if any (``sign`` -1)."""
        states_by_sign = F.create_map(
            F.lit(1), F.struct(*_STATE), F.lit(-1), F.col("exported")
        )
        return (
            self._table.read()
            .filter(self._differs_from_export())
            .select(*ORDER_KEY, F.explode(states_by_sign).alias("sign", "state"))
            .filter(F.isnotnull("state"))
            .select(*ORDER_KEY, "state.*", "sign")
        )

    @staticmethod
    def _differs_from_export() -> Column:
        return F.isnotnull("source_file") & ~F.struct(*_STATE).eqNullSafe(
            F.col("exported")
        )

    def _merge(self, batch_id: str, states: DataFrame) -> None:
        null_exported = F.when(F.lit(False), F.struct(*_STATE)).alias("exported")
        changes = states.select(*ORDER_KEY, *_VERSION, *_STATE, null_exported)
        self._table.merge(batch_id, changes)

    @staticmethod
    def _latest_states(df: DataFrame) -> DataFrame:
        is_from_export = F.isnull("source_file")
        exported_state = F.when(is_from_export, F.struct(*_STATE)).otherwise(
            F.col("exported")
        )
        return (
            df.groupBy(*ORDER_KEY)
            .agg(
                F.max(F.struct(*_VERSION, *_STATE)).alias("latest"),
                F.max(exported_state).alias("exported"),
            )
            .select(*ORDER_KEY, "latest.*", "exported")
            .withColumn("exported", F.when(~is_from_export, F.col("exported")))
        )


class MonthlyRevenue:
    """Originally published and restated revenue, partitioned by purchase month."""

    _SCHEMA = (
        "items_before bigint, revenue_before decimal(28,2), delivered_before decimal(28,2), "
        "items_after bigint, revenue_after decimal(28,2), delivered_after decimal(28,2), "
        "year_month string"
    )
    _FIGURES = ("items", "revenue", "delivered")

    def __init__(self, spark: SparkSession, outputs: Outputs):
        self._spark = spark
        self._path = outputs.table("monthly_revenue")

    def publish(self, orders: DataFrame, items: DataFrame) -> None:
        """Write baseline metrics from the cleaned export. No-op if already published."""
        marker = Location(self._spark, f"{self._path}/_PUBLISHED")
        if marker.exists():
            return
        monthly_metrics = self._signed_figures(
            orders.withColumn("sign", F.lit(1)), items
        )
        metric_cols = [
            F.col(name).alias(f"{name}_{suffix}")
            for suffix in ("before", "after")
            for name in self._FIGURES
        ]
        replace_partitions(
            monthly_metrics.select(*metric_cols, "year_month"),
            self._path,
            ["year_month"],
        )
        marker.write_text("")

    def restate(self, changes: DataFrame, items: DataFrame) -> int:
        """Apply :meth:`OrderTable.changes` and return the number of monthly partitions overwritten.

        Only changed orders are joined. Each month's target is its baseline plus the net delta
        of all changes, so reruns are idempotent.
        """
        deltas = self._signed_figures(changes, items)
        monthly_metrics = self._stored().join(deltas, "year_month", "full").fillna(0)
        targets = {
            f"{name}_after": (F.col(f"{name}_before") + F.col(name)).cast(
                deltas.schema[name].dataType
            )
            for name in self._FIGURES
        }
        is_stale = any_of(F.col(name) != target for name, target in targets.items())
        restated = checkpoint(
            monthly_metrics.filter(is_stale).withColumns(targets).drop(*self._FIGURES)
        )
        if restated_count := restated.count():
            replace_partitions(restated, self._path, ["year_month"])
        return restated_count

    def read(self) -> DataFrame:
        """Return months with items before or after restatement, flagging revenue changes."""
        is_restated = any_of(
            F.col(f"{name}_before") != F.col(f"{name}_after")
            for name in ("revenue", "delivered")
        )
        return (
            self._stored()
            .filter(F.col("items_before") + F.col("items_after") > 0)
            .select(
                "year_month",
                "revenue_before",
                "revenue_after",
                "delivered_before",
                "delivered_after",
                is_restated.alias("restated"),
            )
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(self._SCHEMA).parquet(self._path)

    @staticmethod
    def _signed_figures(orders: DataFrame, items: DataFrame) -> DataFrame:
        signed_amount = F.col("price") * F.col("sign")
        return (
            order_lines(
                orders.dropna(subset=["order_approved_at", PURCHASED_AT]), items
            )
            .groupBy(purchase_month())
            .agg(
                F.sum("sign").alias("items"),
                money_sum(signed_amount).alias("revenue"),
                money_sum(F.when(is_delivered(), signed_amount)).alias("delivered"),
            )
        )
