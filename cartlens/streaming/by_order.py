"""A lookup table bucketed by order ID so that micro-batches can avoid a full table scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cartlens.runtime import new_scratch_path, get_state_partition_count
from cartlens.sources.files import Location

_BUCKET = "order_bucket"
_BUCKETS_PER_PARTITION = 2


class RowsByOrder:
    """A Parquet table with the schema of ``template_df``, hash-partitioned by ``order_id``.

    The bucket count is derived from the session's shuffle partitions and fixed at table creation.
    """

    def __init__(self, template_df: DataFrame, path: str):
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._path = path
        bucket_count_file = Location(self._spark, f"{path}/_BUCKETS")
        if not bucket_count_file.exists():
            bucket_count_file.write_text(
                str(_BUCKETS_PER_PARTITION * get_state_partition_count(self._spark))
            )
        self._buckets = int(bucket_count_file.read_text())

    @classmethod
    def holding(cls, df: DataFrame) -> "RowsByOrder":
        """Create a table from ``df`` in the shared directory."""
        table = cls(df, new_scratch_path(df.sparkSession, "by-order"))
        table.add(df, 0)
        return table

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a batch of rows. A replayed batch overwrites its own directory."""
        bucketed_df = df.select(self._schema.names).withColumn(_BUCKET, self._bucket())
        # Streaming sessions disable AQE and ignore the hint, so every task would write to every bucket.
        is_adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        bucketed_df = (
            bucketed_df.hint("rebalance", _BUCKET)
            if is_adaptive
            else bucketed_df.repartition(_BUCKET)
        )
        bucketed_df.write.parquet(
            f"{self._path}/batch={batch_id}", mode="overwrite", partitionBy=_BUCKET
        )

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Read only the buckets that the order IDs in ``batch_df`` hash to.

        The result is bound to the main session, so a join with it on the left is planned there.
        AQE can then split a skewed order across tasks, which it does not do in a streaming session.
        """
        buckets = [
            bucket for [bucket] in batch_df.select(self._bucket()).distinct().collect()
        ]
        schema = StructType([*self._schema, StructField(_BUCKET, IntegerType())])
        stored_df = self._spark.read.schema(schema).parquet(self._path)
        return stored_df.filter(F.col(_BUCKET).isin(buckets)).select(self._schema.names)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("order_id"), self._buckets).cast("int")
