"""Helpers for reading streams and for starting and awaiting streaming queries.

These jobs use no watermark because rows can arrive months late and must still be counted. State
therefore grows with the number of keys, and is kept in RocksDB rather than on the executor heap.
"""

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlens.runtime import get_state_partition_count
from cartlens.schemas import SCHEMAS
from cartlens.session import temporary_settings

# By default Spark ignores a file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_export_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` with the schema of ``table``, regardless of file age."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, state_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``state_dir``.

    With an ``interval`` such as ``"30 seconds"``, the query uses a processing-time trigger. Without
    one, it processes the available data and stops, which suits scheduled runs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(get_state_partition_count(spark))
    # A streaming query copies the session's settings when it starts.
    with temporary_settings(spark, settings):
        return writer.trigger(**trigger).option("checkpointLocation", state_dir).start()


def run_until_stopped(query: StreamingQuery, stop_event: Event | None = None) -> None:
    """Block until the query terminates or ``stop_event`` is set, letting any in-flight batch finish."""
    stop_event = stop_event or Event()
    try:
        while not (query.awaitTermination(1) or stop_event.is_set()):
            pass
        last_timestamp = _last_batch_timestamp(query)
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and _last_batch_timestamp(query) == last_timestamp
        ):
            query.awaitTermination(1)
    finally:
        query.stop()


def _last_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to the table at ``path``. A replayed batch overwrites its own partition."""
    df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written to ``path`` by :func:`write_batch`."""
    return spark.read.parquet(path).drop("batch")
