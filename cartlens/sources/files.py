"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cartlens.runtime import new_scratch_path


class Location:
    """A path on a Hadoop-compatible file system, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this directory or a path under it."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def stamps(self) -> Iterator[tuple[str, int, int]]:
        """Yield the name, size and modification time of this file, or of each entry in this directory."""
        for entry in self._files.listStatus(self._path):
            yield entry.getPath().getName(), entry.getLen(), entry.getModificationTime()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri)


def validate_output_dirs(
    spark: SparkSession, input_dir: str, *output_dirs: str
) -> None:
    """Reject output paths under the input directory, where they would be ingested as new input."""
    source = Location(spark, input_dir)
    for output_dir in output_dirs:
        if source.contains(Location(spark, output_dir)):
            raise ValueError(
                f"{output_dir} must lie outside the input folder {input_dir}."
            )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory in shared storage and delete it on exit."""
    path = new_scratch_path(spark, label)
    scratch_dir = Location(spark, path)
    scratch_dir.make_folder()
    try:
        yield path
    finally:
        scratch_dir._files.delete(scratch_dir._path, True)
