import csv
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.session import temporary_settings
from cartlens.sources import jdbc
from cartlens.sources.files import Location
from cartlens.sources.jdbc import Database, LoadError, read_jdbc_query, write_jdbc
from cartlens.sources.merge_table import MergeTable
from tests.awkward import TEXTS
from tests.support import assert_rows_equal, table

SPARK_ERRORS = (PySparkException, Py4JJavaError)
TRICKY_TEXTS = [
    None,
    *TEXTS,
    "x" * 70_000,
    *map("".join, product('a ,"\\\r\n', repeat=3)),
]


@pytest.fixture
def priced(spark):
    return StructType.fromDDL("item_name string, price decimal(18,2)")


def test_jdbc_round_trip_preserves_values(spark, tmp_path):
    database = Database.embedded(spark, str(tmp_path / "db"))
    sent_at = datetime(2024, 3, 10, 2, 30)
    rows = [
        (f"\U0001f600{i}", text, sent_at, Decimal("-0.05"))
        for i, text in enumerate(TRICKY_TEXTS)
    ]
    df = table(
        spark, "id string, note string, sent timestamp_ntz, price decimal(18,2)", *rows
    )
    assert [write_jdbc(df, database, "notes", ["id"]) for _ in range(2)] == [
        len(rows)
    ] * 2
    assert_rows_equal(read_jdbc_query(spark, database, "SELECT * FROM notes"), rows)


def test_write_jdbc_retries_then_raises_on_extra_rows(spark, tmp_path, monkeypatch):
    database = Database.embedded(spark, str(tmp_path / "db"))
    row_counts = iter([4, 3, 4, 4])
    monkeypatch.setattr(
        jdbc, "read_jdbc_query", lambda *_: table(spark, "n int", (next(row_counts),))
    )
    assert write_jdbc(spark.range(3), database, "numbers") == 3
    with pytest.raises(LoadError):
        write_jdbc(spark.range(3), database, "numbers")


def test_failed_load_preserves_target_and_next_load_cleans_up_staging(spark, tmp_path):
    def count_rows(source):
        return read_jdbc_query(
            spark, database, f"SELECT COUNT(*) AS n FROM {source}"
        ).first()[0]

    database = Database.embedded(spark, str(tmp_path / "db"))
    write_jdbc(spark.range(3), database, "numbers")
    failing_df = spark.range(12_000, numPartitions=1).select(
        F.expr("1 div (11999 - id)").alias("id")
    )
    non_transactional_db = replace(database, options={"isolationLevel": "NONE"})
    with pytest.raises(SPARK_ERRORS):
        write_jdbc(failing_df, non_transactional_db, "numbers")
    assert (count_rows("numbers"), count_rows("numbers_staging")) == (3, 10_000)

    write_jdbc(spark.range(5), database, "numbers")
    assert (
        count_rows("numbers"),
        count_rows("sys.systables WHERE tabletype = 'T'"),
    ) == (5, 1)


@pytest.mark.parametrize(
    ("scheme", "swap"),
    [
        ("mysql", "RENAME TABLE t TO t_retired, s TO t"),
        ("postgresql", "ALTER TABLE s RENAME TO t"),
    ],
)
def test_atomic_swap_uses_dialect_specific_sql(scheme, swap):
    assert (
        Database(f"jdbc:{scheme}://db.invalid/shop").swap_statements(
            "s", "t", exists=True
        )[1]
        == swap
    )


def test_database_loads_from_settings_and_omits_password_from_repr(spark):
    # The URL and password are dummy values.
    url = "jdbc:mysql://db.invalid/shop"
    password = "made-up"
    settings = {
        "spark.cartlens.database.url": url,
        "spark.cartlens.database.password": password,
    }
    assert Database.from_settings(spark) is None
    with temporary_settings(spark, settings):
        database = Database.from_settings(spark)
    assert (database.url, database.options) == (url, {"password": password})
    assert password not in repr(database)
    assert database.quote("price") == "`price`"


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_ones_df(spark, num_rows):
    return spark.range(num_rows).withColumn("n", F.lit(1).cast("long"))


def test_merge_is_idempotent_and_rewrites_only_affected_buckets(spark, tmp_path):
    counters = MergeTable(spark, str(tmp_path), ["id"], add_up, buckets=4)
    assert counters.merge("none", make_ones_df(spark, 0))
    assert_rows_equal(counters.read(), [])
    assert counters.merge("all/1", make_ones_df(spark, 40))
    assert counters.merge("one", make_ones_df(spark, 1))
    assert not counters.merge("all/1", make_ones_df(spark, 40))
    assert_rows_equal(counters.read(), [(key, 1 + (key == 0)) for key in range(40)])
    assert len(list(tmp_path.glob("data/*/slot=1"))) == 1


def test_small_batches_are_visible_immediately_but_defer_compaction(spark, tmp_path):
    counters = MergeTable(spark, str(tmp_path), ["id"], add_up)
    batch_sizes = []
    for batch_size, expect_rewrite in (
        (1_000, True),
        (5, False),
        (9, False),
        (12, True),
        (3, False),
    ):
        files_before = set(tmp_path.glob("data/**/*.parquet"))
        counters.merge(batch_size, make_ones_df(spark, batch_size))
        batch_sizes.append(batch_size)
        assert (
            set(tmp_path.glob("data/**/*.parquet")) != files_before
        ) == expect_rewrite
        assert_rows_equal(
            counters.read(),
            [(key, sum(key < size for size in batch_sizes)) for key in range(1_000)],
        )


def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    counters = MergeTable(spark, str(tmp_path), ["id"], add_up)
    counters.merge(1, make_ones_df(spark, 3))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "write_text", raise_connection_error)
        counters.merge(2, make_ones_df(spark, 4))
    assert_rows_equal(counters.read(), [(0, 1), (1, 1), (2, 1)])

    MergeTable(spark, str(tmp_path), ["id"], add_up, buckets=3).merge(
        2, make_ones_df(spark, 4)
    )
    assert_rows_equal(counters.read(), [(0, 2), (1, 2), (2, 2), (3, 1)])
