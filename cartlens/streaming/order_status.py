"""Track the current status of each order from a stream of order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.operators.landing import ORDER_FILES, parse_records, filter_valid_records
from cartlens.plans.publishing import Outputs
from cartlens.schemas import ORDER_KEY
from cartlens.sources.merge_table import MergeTable
from cartlens.streaming.running import start_stream


def current_statuses(files: DataFrame) -> DataFrame:
    """Return each order's latest status and record statistics from batch or streaming landing files.

    Each record is exploded into two rows, one keyed by its file position and one by its status.
    Deduplicating these rows ignores redelivered files and reduces the distinct status count to a
    plain count, which avoids collecting an unbounded set per order.
    """
    record_key = F.struct("file_name", "record_no", F.lit(None).alias("order_status"))
    status_key = F.struct(
        F.lit(None).alias("file_name"), F.lit(None).alias("record_no"), "order_status"
    )
    return (
        filter_valid_records(parse_records(files, ORDER_FILES))
        .select("order_id", "order_status", "written_at", "file_name", "record_no")
        .withColumn("fact", F.explode(F.array(record_key, status_key)))
        .dropDuplicates(["order_id", "fact"])
        .groupBy("order_id")
        .agg(
            F.max_by(
                "order_status", F.struct("written_at", "file_name", "record_no")
            ).alias("order_status"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
            F.count("fact.record_no").alias("records"),
            F.count("fact.order_status").alias("statuses_seen"),
        )
    )


class OrderStatus:
    """Materialize :func:`current_statuses` by upserting the orders changed in each micro-batch."""

    _NAME = "order_status"

    def __init__(self, spark: SparkSession, outputs: Outputs):
        self._spark = spark
        self._state_dir = outputs.stream_state(self._NAME)
        self._table = MergeTable(
            spark, outputs.table(self._NAME), ORDER_KEY, self._keep_best_informed
        )

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of landing files."""
        writer = (
            current_statuses(files)
            .writeStream.outputMode("update")
            .foreachBatch(self._update)
        )
        return start_stream(self._spark, writer, self._state_dir, interval)

    def read(self) -> DataFrame:
        """Return one row per order, as of the last completed batch."""
        return self._table.read()

    def _update(self, changed_orders: DataFrame, batch_id: int) -> None:
        if not self._table.merge(batch_id, changed_orders):
            # The merge skips a replayed batch, but Spark only commits state if the batch is consumed.
            changed_orders.write.format("noop").save(mode="append")

    @staticmethod
    def _keep_best_informed(df: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct(*df.columns), "records").alias("newest")
        return df.groupBy("order_id").agg(latest_record).select("newest.*")
