"""Idempotent ingestion of landing files into Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.landing import FileKind, build_file_ledger, parse_records
from cartlens.plans.publishing import Outputs
from cartlens.sources.files import Location
from cartlens.sources.parquet import append_new_rows, read_with_matching_schema

FILE_KEY = ["file_name"]
_RECORD_KEY = ["file_name", "record_no"]


def filter_new_files(files: DataFrame, registry_path: str) -> DataFrame:
    """Return the files not yet recorded at ``registry_path``, so no file is parsed twice."""
    if not Location(files.sparkSession, registry_path).exists():
        return files
    return files.join(
        read_with_matching_schema(files.select(*FILE_KEY), registry_path),
        FILE_KEY,
        "left_anti",
    )


def update_ledger(files: DataFrame, outputs: Outputs) -> DataFrame:
    """Append each new file's validation result to the ledger, and return the full ledger."""
    path = outputs.table("file_ledger")
    return append_new_rows(
        build_file_ledger(filter_new_files(files, path)), path, FILE_KEY
    )


def ingest_files(files: DataFrame, file_kind: FileKind, outputs: Outputs) -> DataFrame:
    """Ingest new files of the given kind, and return all records ingested so far.

    A single pass writes typed records to the ``state=valid`` partition and invalid records to
    ``state=quarantined``. Files are marked as processed last, so the next run completes an
    interrupted load.
    """
    registry_path = outputs.table(f"{file_kind.table}_loaded_files")
    state = F.when(F.isnull("problem"), "valid").otherwise("quarantined")
    records = append_new_rows(
        parse_records(filter_new_files(files, registry_path), file_kind).withColumn(
            "state", state
        ),
        outputs.table(f"{file_kind.table}_records"),
        _RECORD_KEY,
        partition_by=["state"],
    )
    append_new_rows(
        files.filter(file_kind.names_file()).select(*FILE_KEY), registry_path, FILE_KEY
    )
    return records.drop("state")
