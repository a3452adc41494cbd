"""A Parquet table that supports batch upserts with exactly-once semantics.

Rows are hash-partitioned into buckets, and a merge rewrites only the buckets affected by its batch.
Each bucket alternates between two directories (slots): a merge reads the active slot, writes the
inactive one, then records the swap and the batch ID in one small commit file. An interrupted merge
therefore has no visible effect, and a replayed batch is detected and skipped.

A small batch would still affect most buckets of a large table. Such batches are stored as pending
deltas and merged on read until enough accumulate to justify compaction.

A table supports one writer at a time. A DataFrame from ``read`` stays valid through the next merge,
but not the one after.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.runtime import checkpoint, get_state_partition_count
from cartlens.sources.files import Location
from cartlens.sources.parquet import replace_partitions, replace_table

_MAX_PENDING_BATCHES = 100
_MAX_PENDING_FRACTION = 0.02


@dataclass(frozen=True)
class _Commit:
    """The state of a table after its ``number``-th merge."""

    schema: dict
    buckets: int
    number: int = 0
    batch_id: str | None = None
    live_slots: dict[str, int] = field(default_factory=dict)
    rows_received: int = 0
    pending_sizes: list[int] = field(default_factory=list)

    def can_defer(self, row_count: int) -> bool:
        below_threshold = (
            sum(self.pending_sizes) + row_count
            < self.rows_received * _MAX_PENDING_FRACTION
        )
        return below_threshold and len(self.pending_sizes) < _MAX_PENDING_BATCHES


class MergeTable:
    """A Parquet table at ``path`` with one row per ``key``.

    ``combine`` reduces rows with the table's schema to one per key. It must preserve all keys and give
    the same result on partially combined input. ``buckets`` only applies to the first merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        buckets: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._combine = combine
        self._buckets = buckets or get_state_partition_count(spark)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        latest = self._last_commit()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been merged into {self._path} yet.")
        df = self._read_buckets(latest, latest.live_slots)
        return (
            self._combine(df.unionByName(self._read_pending(latest)))
            if latest.pending_sizes
            else df
        )

    def merge(self, batch_id: str | int, changes: DataFrame) -> bool:
        """Merge a batch unless its ID is already committed, and return whether it was applied."""
        batch_id = str(batch_id)
        latest = self._last_commit() or _Commit(
            changes.schema.jsonValue(), self._buckets
        )
        # A commit records only its own batch ID, so write a marker file before it is superseded.
        if latest.batch_id is not None and not self._marker(latest.batch_id).exists():
            self._marker(latest.batch_id).write_text("")
        if self._marker(batch_id).exists():
            return False

        changes = checkpoint(changes)
        row_count = changes.count()
        if latest.can_defer(row_count):
            replace_table(changes, self._pending_folder(len(latest.pending_sizes)))
            state = replace(latest, pending_sizes=[*latest.pending_sizes, row_count])
        else:
            slots = self._write_spare_slots(
                latest, self._read_pending(latest).unionByName(changes)
            )
            state = replace(
                latest, live_slots=latest.live_slots | slots, pending_sizes=[]
            )
        commit = replace(
            state,
            number=latest.number + 1,
            batch_id=batch_id,
            rows_received=latest.rows_received + row_count,
        )
        self._commit_file(commit.number).write_text(json.dumps(asdict(commit)))
        return True

    def _write_spare_slots(self, commit: _Commit, changes: DataFrame) -> dict[str, int]:
        """Write each affected bucket's merged rows to its inactive slot and return the slots by bucket."""
        bucket = F.pmod(F.xxhash64(*self._key), commit.buckets).cast("string")
        affected_buckets = [
            name for [name] in changes.select(bucket).distinct().collect()
        ]
        inactive_slots = {
            name: 1 - commit.live_slots.get(name, 1) for name in affected_buckets
        }
        if affected_buckets:
            merged_df = self._combine(
                self._read_buckets(commit, affected_buckets).unionByName(changes)
            )
            slot = bucket.isin(
                [name for name in affected_buckets if inactive_slots[name] == 1]
            ).cast("int")
            bucketed_df = merged_df.withColumns({"bucket": bucket, "slot": slot})
            replace_partitions(bucketed_df, f"{self._path}/data", ["bucket", "slot"])
        return inactive_slots

    def _read_buckets(self, commit: _Commit, buckets: Iterable[str]) -> DataFrame:
        slots = commit.live_slots
        paths = [
            f"{self._path}/data/bucket={name}/slot={slots[name]}"
            for name in buckets
            if name in slots
        ]
        return self._read_folders(commit, paths)

    def _read_pending(self, commit: _Commit) -> DataFrame:
        return self._read_folders(
            commit, map(self._pending_folder, range(len(commit.pending_sizes)))
        )

    def _read_folders(self, commit: _Commit, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def _last_commit(self) -> _Commit | None:
        """Find the latest commit by binary search; long-running streams write too many to list each time."""

        def is_missing(number: int) -> bool:
            return not self._commit_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            _Commit(**json.loads(self._commit_file(number).read_text()))
            if number
            else None
        )

    def _pending_folder(self, index: int) -> str:
        return f"{self._path}/pending/{index}"

    def _commit_file(self, number: int) -> Location:
        return Location(self._spark, f"{self._path}/commits/{number}.json")

    def _marker(self, batch_id: str) -> Location:
        return Location(
            self._spark, f"{self._path}/merged/batch-{quote(batch_id, safe='')}"
        )
