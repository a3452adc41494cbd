"""Convert CSV exports from external systems into the typed Parquet tables used by the queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import count_sum
from cartlens.operators.profiling import aggregate_rows
from cartlens.runtime import union_labelled
from cartlens.schemas import STUDY_INPUTS
from cartlens.sources.csv import OUTSIDE_MARKERS, load_csv_exports
from cartlens.sources.files import validate_output_dirs


def load_external_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    null_markers: Sequence[str] = OUTSIDE_MARKERS,
) -> dict[str, DataFrame]:
    """Overwrite the nine ``<table>.parquet`` tables in ``output_dir`` with the CSV exports in ``input_dir``.

    In every column, a value that exactly matches one of ``null_markers`` is read as null, even if quoted.
    """
    validate_output_dirs(spark, input_dir, output_dir)
    return load_csv_exports(
        spark, input_dir, STUDY_INPUTS, output_dir, markers=null_markers
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return per-column row, null and (for strings) character counts to reconcile with the source."""

    def compute_table_totals(df: DataFrame) -> DataFrame:
        column_metrics = [
            {
                "column_name": F.lit(name),
                "row_count": F.count("*"),
                "null_count": F.count_if(F.isnull(name)),
                "characters": (
                    count_sum(F.length(name))
                    if data_type == "string"
                    else F.lit(None).cast("long")
                ),
            }
            for name, data_type in df.dtypes
        ]
        return aggregate_rows(df, column_metrics)

    return union_labelled(
        {name: compute_table_totals(df) for name, df in tables.items()}, "table_name"
    )
