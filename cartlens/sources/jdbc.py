"""Load tables into a SQL database and query it over JDBC."""

import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import is_local_mode
from cartlens.sources.files import Location

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.cartlens.database."
JDBC_BATCH_SIZE = 5_000

_MAX_VARCHAR_LENGTH = 4_000
_MYSQL_FAMILY = ("jdbc:mysql", "jdbc:mariadb")


class LoadError(RuntimeError):
    """Raised when the loaded row count does not match the source row count."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` are Spark JDBC options, such as ``user`` and ``password``.

    ``url`` and ``options`` may contain secrets, so both are excluded from the repr.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """The database in ``spark.cartlens.database.url``; sibling settings become options."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Self:
        """Configure an embedded Derby database in ``folder``. Only supported in local mode."""
        uri = Location(spark, folder).uri
        if not (is_local_mode(spark) and uri.startswith("file:")):
            raise RuntimeError(
                f"Executors cannot reach an embedded database: set {SETTINGS_PREFIX}url."
            )
        # Derby would otherwise write its log to the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", os.devnull
        )
        # Additional connections would only block on Derby's locks, each occupying a core.
        return cls(
            f"jdbc:derby:{uri.removeprefix('file:')};create=true", max_connections=2
        )

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote_char = "`" if self.url.startswith(_MYSQL_FAMILY) else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def swap_statements(self, staging: str, table: str, exists: bool) -> list[str]:
        """Return the SQL statements that replace ``table`` with ``staging``, to run in one transaction."""
        if self.url.startswith(_MYSQL_FAMILY) and exists:
            # MySQL and MariaDB implicitly commit DDL, but a multi-table RENAME is atomic.
            old_table = f"{table}_retired"
            rename_sql = f"RENAME TABLE {table} TO {old_table}, {staging} TO {table}"
            return [
                f"DROP TABLE IF EXISTS {old_table}",
                rename_sql,
                f"DROP TABLE {old_table}",
            ]
        if self.url.startswith((*_MYSQL_FAMILY, "jdbc:derby", "jdbc:db2")):
            rename_sql = f"RENAME TABLE {staging} TO {table}"
        else:
            rename_sql = f"ALTER TABLE {staging} RENAME TO {table}"
        return [f"DROP TABLE {table}", rename_sql] if exists else [rename_sql]


def read_jdbc_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Push a query down to the database. The result is read over a single connection, so keep it small."""
    reader = spark.read.format("jdbc").options(**database.options)
    return reader.load(url=database.url, query=query, preferTimestampNTZ=True)


def write_jdbc(
    df: DataFrame,
    database: Database,
    table: str,
    keys: Sequence[str] = (),
    max_attempts: int = 2,
) -> int:
    """Atomically replace a database table and return its row count.

    Spark commits once per partition, so rows are written to ``<table>_staging`` first. Once its row
    count matches the source, the staging table replaces the target in a single transaction. A failed
    load leaves the target intact, and the next load overwrites the leftover staging table.

    A task retried after its commit inserts duplicates. The row count check detects this and the
    load is retried. Pass a materialized DataFrame, because ``df`` is read more than once.

    Strings are stored in the database's unbounded text type. The ``keys`` columns, which must be non-null,
    use ``VARCHAR`` sized to their longest value instead, so every database can compare and index them.
    """
    source_count, *max_lengths = df.agg(
        F.count("*"), *(F.max(F.octet_length(key)) for key in keys)
    ).first()
    staging = f"{table}_staging"
    options = {
        "url": database.url,
        "dbtable": staging,
        "batchsize": JDBC_BATCH_SIZE,
        "numPartitions": database.max_connections,
        **database.options,
    }
    key_sizes = {key: length or 1 for key, length in zip(keys, max_lengths)}
    if types := [
        f"{key} VARCHAR({size})"
        for key, size in key_sizes.items()
        if size <= _MAX_VARCHAR_LENGTH
    ]:
        options["createTableColumnTypes"] = ", ".join(types)

    for _ in range(max_attempts):
        df.write.format("jdbc").options(**options).save(mode="overwrite")
        count_sql = f"SELECT COUNT(*) AS total_rows FROM {staging}"
        loaded_count = read_jdbc_query(df.sparkSession, database, count_sql).first()[0]
        if loaded_count == source_count:
            _promote_staging_table(df.sparkSession, database, staging, table)
            return source_count
        logger.warning(
            "%s holds %d rows, but %d were sent.", staging, loaded_count, source_count
        )
    raise LoadError(
        f"{staging} did not hold the {source_count} rows sent, in {max_attempts} attempts."
    )


def _promote_staging_table(
    spark: SparkSession, database: Database, staging: str, table: str
) -> None:
    """Swap in the staging table over a direct JDBC connection, since Spark has no transaction API."""
    properties = spark._jvm.java.util.Properties()
    properties.putAll(dict(database.options))
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        statement = connection.createStatement()
        try:
            statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
            exists = True
        except Py4JJavaError:
            exists = False
        connection.setAutoCommit(False)
        try:
            for sql in database.swap_statements(staging, table, exists):
                statement.executeUpdate(sql)
            connection.commit()
        finally:
            connection.rollback()
    finally:
        connection.close()
