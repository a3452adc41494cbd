"""End-to-end tests for the batch jobs, starting from CSV files in the upstream format."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartlens import cli
from cartlens.plans.customer_totals import CustomerTotals
from cartlens.plans.tables import RefreshTables
from cartlens.queries.customers import customer_recommendations
from cartlens.queries.sql import load_statement
from cartlens.schemas import ITEMS, ORDERS, SELLERS, STUDY_INPUTS
from cartlens.sources.parquet import ParquetExports
from tests.awkward import generate_edge_case_exports, write_csv
from tests.support import assert_matches_sql, assert_rows_equal, column, connect

PERIOD = "2024-09"


@pytest.fixture
def input_dir(tmp_path):
    exports = generate_edge_case_exports()
    for name in STUDY_INPUTS:
        write_csv(
            name,
            exports[name],
            tmp_path / "input" / f"{name}.csv",
            reverse_columns=True,
        )
    return tmp_path / "input"


def test_loads_external_exports_with_custom_null_markers(spark, input_dir, tmp_path):
    rows = [("a", "?", "?", "NA"), ("b", 7, " ?", "")]
    write_csv(SELLERS, rows, input_dir / "sellers.csv")
    cli.main(
        [
            "load",
            "--input",
            str(input_dir),
            "--output",
            str(tmp_path / "typed"),
            "--markers",
            "?",
        ]
    )
    loaded = ParquetExports(spark, str(tmp_path / "typed"))
    assert_rows_equal(loaded[SELLERS], [("a", None, None, "NA"), rows[1]])
    assert_rows_equal(loaded[ITEMS], generate_edge_case_exports()[ITEMS])


def test_customer_totals_match_full_recomputation_with_reordered_and_replayed_batches(
    spark, awkward_dir, outputs
):
    lines_df = RefreshTables.from_parquet(spark, awkward_dir).customer_lines
    batch_id = F.pmod(F.hash("order_id"), 3)
    merge_results = [
        CustomerTotals(spark, outputs).merge(lines_df.filter(batch_id == n), str(n))
        for n in (2, 0, 2, 1)
    ]
    assert merge_results == [True, True, False, True]
    assert_matches_sql(
        CustomerTotals(spark, outputs).read(),
        awkward_dir,
        load_statement("customer_totals"),
    )


@pytest.mark.parametrize("name", ["payment_type_share", "rfm_segments"])
def test_cli_writes_query_result(spark, awkward_dir, outputs, name):
    cli.main(["query", name, "--input", awkward_dir, "--output", outputs.root])
    result_df = spark.read.parquet(outputs.table(f"results/{name}"))
    assert_matches_sql(result_df, awkward_dir, load_statement(name))
