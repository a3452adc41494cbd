"""Column selection and renaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def normalize_name(name: str) -> str:
    """Trim and lowercase a column name, replacing each inner space with an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Apply :func:`normalize_name` to every column."""
    return df.toDF(*map(normalize_name, df.columns))


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns, in that order."""
    selected = df if keep is None else df.select(*keep)
    return selected.drop(*drop).withColumnsRenamed(dict(rename or {}))
