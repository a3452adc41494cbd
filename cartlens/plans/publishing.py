"""Publish results to report snapshots, dashboard extracts, the catalog and a SQL database."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import to_money
from cartlens.operators.dashboard import report_datasets
from cartlens.operators.insights import insight_facts, insight_narrative
from cartlens.runtime import run_concurrently, new_scratch_path, union_labelled
from cartlens.schemas import CUSTOMER_UNIQUE_ID
from cartlens.sources.catalog import publish_tables
from cartlens.sources.csv import export_csv
from cartlens.sources.jdbc import Database, read_jdbc_query, write_jdbc
from cartlens.sources.parquet import replace_table
from cartlens.sources.reports import write_report_snapshot

# Published database and table names that analysts and the dashboard depend on.
BUSINESS_DATABASE = "business"
MASTER_TABLE = "master_table"
RFM_TABLE = "rfm_table"

_DATABASE_KEYS = {
    MASTER_TABLE: (
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        CUSTOMER_UNIQUE_ID,
    ),
    RFM_TABLE: (CUSTOMER_UNIQUE_ID,),
}
# Columns used to reconcile each table's load: (column to sum, column to count nulls in).
_CONTROL_COLUMNS = {
    MASTER_TABLE: ("price", "delivery_time"),
    RFM_TABLE: ("monetary", "churn_probability"),
}


@dataclass(frozen=True)
class Outputs:
    """An output root directory and its path layout."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None = None) -> Self:
        """Use ``output_dir`` as the root, defaulting to a new directory in shared storage."""
        return cls(output_dir or new_scratch_path(spark, "outputs"))

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def extract(self, name: str) -> str:
        return f"{self.root}/extracts/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def stream_state(self, name: str) -> str:
        return f"{self.root}/stream_state/{name}"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite the named Parquet table and return the persisted data."""
        return replace_table(df, self.table(name))

    def database(self, spark: SparkSession) -> Database:
        """Return the session's configured database or, in local mode, an embedded one under the root."""
        return Database.from_settings(spark) or Database.embedded(
            spark, f"{self.root}/database"
        )


def publish_chart_data(
    master: DataFrame,
    segments: DataFrame,
    payments: DataFrame,
    outputs: Outputs,
    period: str,
) -> DataFrame:
    """Write the monthly report's six datasets for ``period`` and return the snapshot."""
    datasets = report_datasets(master, segments, payments)
    return write_report_snapshot(datasets, outputs.report("datasets"), period)


def publish_facts(
    master: DataFrame, segments: DataFrame, outputs: Outputs, period: str
) -> DataFrame:
    """Write the headline metrics for ``period`` and return the snapshot."""
    facts = insight_facts(master, segments)
    return write_report_snapshot(facts, outputs.report("insight_facts"), period)


def publish_narrative(facts: DataFrame, outputs: Outputs, period: str) -> DataFrame:
    """Write the insight narrative for ``period`` and return the snapshot."""
    return write_report_snapshot(
        insight_narrative(facts), outputs.report("narrative"), period
    )


def publish_extracts(master: DataFrame, segments: DataFrame, outputs: Outputs) -> None:
    """Overwrite the two CSV extracts that the dashboard reads."""
    run_concurrently(
        master.sparkSession,
        lambda: export_csv(master, outputs.extract(MASTER_TABLE)),
        lambda: export_csv(segments, outputs.extract(RFM_TABLE)),
    )


def publish_to_catalog(
    master: DataFrame, segments: DataFrame, outputs: Outputs
) -> DataFrame:
    """Publish the master and RFM tables to the ``business`` database, and return the published master."""
    tables = {MASTER_TABLE: master, RFM_TABLE: segments}
    database_dir = f"{outputs.root}/{BUSINESS_DATABASE}"
    return publish_tables(master.sparkSession, BUSINESS_DATABASE, tables, database_dir)[
        MASTER_TABLE
    ]


def load_database_table(df: DataFrame, database: Database, table: str) -> int:
    """Overwrite the master or RFM table in a SQL database, and return the verified row count."""
    return write_jdbc(df, database, table, _DATABASE_KEYS[table])


def database_control_totals(
    spark: SparkSession, database: Database, *tables: str
) -> DataFrame:
    """Compute each table's row count, distinct customers, total amount and null count in the database."""

    def query_table_totals(table: str) -> DataFrame:
        amount_col, nullable_col = map(database.quote, _CONTROL_COLUMNS[table])
        query = (
            f"SELECT COUNT(*) AS total_rows, COUNT(DISTINCT {database.quote(CUSTOMER_UNIQUE_ID)}) AS people, "
            f"SUM({amount_col}) AS amount, COUNT(*) - COUNT({nullable_col}) AS null_values FROM {table}"
        )
        return read_jdbc_query(spark, database, query).select(
            F.col("total_rows").cast("long").alias("total_rows"),
            F.col("people").cast("long").alias("people"),
            to_money("amount").alias("amount"),
            F.col("null_values").cast("long").alias("null_values"),
        )

    return union_labelled(
        {table: query_table_totals(table) for table in tables}, "table_name"
    )
