"""Validation and parsing of CSV files in the landing zone.

Every operator takes a table of files: ``file_name``, ``written_at`` and ``file_text``. Files differ
in column order, header spelling and line endings, so fields are mapped using each file's header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.csv_text import (
    field_value,
    header_names,
    split_fields,
    split_records,
)
from cartlens.functions.logic import any_of
from cartlens.functions.times import parse_time
from cartlens.operators.spreading import ensure_parallelism
from cartlens.schemas import ORDERS, REVIEWS, SCHEMAS, TIME_COLUMNS


@dataclass(frozen=True)
class FileKind:
    """Maps a file name ``prefix`` to its source ``table`` and validation rules."""

    prefix: str
    table: str
    required: Sequence[str]
    scores: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return SCHEMAS[self.table].names

    def names_file(self) -> Column:
        return F.col("file_name").startswith(self.prefix)

    def fits_header(self) -> Column:
        """Check whether the header contains each schema column exactly once."""
        known_columns = F.filter("header", lambda name: name.isin(self.columns))
        return F.sort_array(known_columns) == F.lit(sorted(self.columns))


ORDER_FILES = FileKind("orders_", ORDERS, ("order_id", "customer_id"))
REVIEW_FILES = FileKind(
    "reviews_", REVIEWS, ("review_id", "order_id"), ("review_score",)
)
FILE_KINDS = (ORDER_FILES, REVIEW_FILES)

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_INFERRED_TYPES = ["empty", "bigint", "double", "string"]


def _is_csv() -> Column:
    return F.col("file_name").endswith(".csv")


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Split each file into its ``header`` names (null if absent) and data ``records``."""
    return (
        ensure_parallelism(files, "file_name")
        .withColumn("lines", split_records(F.col("file_text")))
        .select(
            "file_name",
            "written_at",
            header_names(F.get("lines", 0)).alias("header"),
            F.slice("lines", 2, F.array_size("lines")).alias("records"),
        )
    )


def build_file_ledger(files: DataFrame) -> DataFrame:
    """Return each file's validation status and, if accepted, its total and ragged record counts."""
    is_known_kind = any_of(kind.names_file() for kind in FILE_KINDS)
    status = (
        F.when(~_is_csv(), "ignored")
        .when(~is_known_kind, "unknown_kind")
        .when(F.isnull("header"), "empty")
        .when(
            any_of(kind.names_file() & kind.fits_header() for kind in FILE_KINDS),
            "accepted",
        )
        .otherwise("bad_header")
    )
    column_count = F.array_size("header")
    ragged_records = F.filter(
        "records", lambda record: F.array_size(split_fields(record)) != column_count
    )
    is_accepted = F.col("verdict") == "accepted"
    return (
        _split_header_and_records(
            files.withColumn(
                "file_text", F.when(_is_csv() & is_known_kind, F.col("file_text"))
            )
        )
        .withColumn("verdict", status)
        .select(
            "file_name",
            "verdict",
            F.when(is_accepted, F.array_size("records")).cast("long").alias("records"),
            F.when(is_accepted, F.array_size(ragged_records))
            .cast("long")
            .alias("ragged_records"),
        )
    )


def parse_records(files: DataFrame, kind: FileKind) -> DataFrame:
    """Parse accepted files of one kind into typed records with a ``problem`` code (null if valid)."""
    column_positions = F.array(
        *(F.array_position("header", column).cast("int") for column in kind.columns)
    )
    # Rejected files explode to zero rows. A filter would be pushed down and split each file twice.
    records = (
        _split_header_and_records(files.filter(_is_csv() & kind.names_file()))
        .withColumns({"layout": column_positions, "width": F.array_size("header")})
        .select(
            "file_name",
            "written_at",
            "layout",
            "width",
            F.posexplode(F.when(kind.fits_header(), F.col("records"))).alias(
                "index", "record"
            ),
        )
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn("ragged", F.array_size("fields") != F.col("width"))
    )
    fields = {
        column: F.when(~F.col("ragged"), F.element_at("fields", F.col("layout")[index]))
        for index, column in enumerate(kind.columns)
    }
    string_records = records.withColumns(fields).withColumns(
        {column: field_value(F.col(column)) for column in kind.columns}
    )

    time_columns = TIME_COLUMNS[kind.table]
    parsers = {
        **dict.fromkeys(kind.scores, _parse_score),
        **dict.fromkeys(time_columns, parse_time),
    }
    typed_records = string_records.withColumns(
        {f"_{name}": parse(F.col(name)) for name, parse in parsers.items()}
    )

    def has_parse_error(columns: Sequence[str]) -> Column:
        return any_of(
            F.isnotnull(column) & F.isnull(f"_{column}") for column in columns
        )

    error_code = (
        F.when(F.col("ragged"), "ragged")
        .when(any_of(F.isnull(column) for column in kind.required), "missing_key")
        .when(has_parse_error(kind.scores), "bad_score")
        .when(has_parse_error(time_columns), "bad_time")
    )
    return typed_records.select(
        "file_name",
        (F.col("index") + 1).cast("long").alias("record_no"),
        "written_at",
        *(
            F.col(f"_{name}" if name in parsers else name).alias(name)
            for name in kind.columns
        ),
        error_code.alias("problem"),
    )


def _parse_score(text: Column) -> Column:
    return F.when(text.isin("1", "2", "3", "4", "5"), text.try_cast("int"))


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep parsed records that passed validation and drop the ``problem`` column."""
    # A filter predicate would be pushed below the parsing and split each record once per field.
    record = F.struct(*(column for column in records.columns if column != "problem"))
    return records.select(F.inline(F.when(F.isnull("problem"), F.array(record))))


def infer_schemas(files: DataFrame) -> DataFrame:
    """Count files by file kind, column and inferred type. Records are not sampled."""
    # Append a null record per file so the columns of header-only files are reported as empty.
    records = (
        _split_header_and_records(files.filter(_is_csv()))
        .select(
            "file_name",
            "header",
            F.explode(F.array_append("records", F.lit(None))).alias("record"),
        )
        .select("file_name", "header", split_fields(F.col("record")).alias("fields"))
    )
    first_position = F.array_position("header", F.col("column_name")).cast("int")
    is_well_formed = F.array_size("fields") == F.array_size("header")
    cells = (
        records.withColumn("column_name", F.explode("header"))
        .withColumn(
            "field", F.when(is_well_formed, F.element_at("fields", first_position))
        )
        .withColumn("value", field_value(F.col("field")))
    )
    value = F.col("value")
    type_index = (
        F.when(value.isNull(), _INFERRED_TYPES.index("empty"))
        .when(value.rlike(r"\A-?[0-9]{1,18}\z"), _INFERRED_TYPES.index("bigint"))
        .when(
            value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), _INFERRED_TYPES.index("double")
        )
        .otherwise(_INFERRED_TYPES.index("string"))
    )
    return (
        cells.groupBy("file_name", "column_name")
        .agg(F.get(F.lit(_INFERRED_TYPES), F.max(type_index)).alias("inferred_type"))
        .groupBy(
            F.regexp_extract("file_name", r"\A[^_.]*", 0).alias("kind"),
            "column_name",
            "inferred_type",
        )
        .agg(F.count("*").alias("files"))
    )
