"""Read and write relational database tables over JDBC.

Spark commits each partition of a JDBC write separately, so a failed job leaves a partial load and
a retried task inserts duplicates. To avoid this, executors write to a staging table, its row count
is verified, and a single database transaction then publishes the rows to the target table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.errors import DataError
from tillhouse.operators.merge import validate_merge_keys
from tillhouse.operators.profiling import sql_columns
from tillhouse.session import utc_now
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.maintenance import BACKUP_TIME_FORMAT, validate_load_mode
from tillhouse.storage.scratch import new_scratch_path

logger = logging.getLogger(__name__)

JDBC_URL_KEY = "spark.tillhouse.jdbc.url"
BATCH_SIZE = 1000

_FETCH_SIZE = 10_000
_MAX_STAGING_ATTEMPTS = 3
# Derby's maximum VARCHAR length in UTF-16 code units. One character takes up to two units.
_DERBY_MAX_VARCHAR_LENGTH = 32_672


class Database:
    """A JDBC database. The JDBC driver jar must be on the driver and executor classpaths.

    ``connections`` limits the number of tasks that connect concurrently. Identifiers are quoted to
    preserve their case. Table names may be qualified as ``schema.table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.connections = connections
        self._url = url
        self._properties = dict(properties or {})
        self._is_derby = url.startswith("jdbc:derby:")

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Return the database at ``spark.tillhouse.jdbc.url``, or a new embedded one if unset.

        An embedded Derby database is only accessible from this process, so loading and reading it
        requires in-process executors, that is, a ``local`` master.
        """
        url = spark.conf.get(JDBC_URL_KEY, None)
        if url:
            return cls(spark, url)
        db_dir = HadoopPath(spark, new_scratch_path(spark, "database"))
        if not str(db_dir).startswith("file:"):
            return cls(spark, f"jdbc:derby:memory:{db_dir.name};create=true")
        path = str(db_dir).removeprefix("file:")
        # By default, Derby writes its log to the working directory.
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{path}.log")
        return cls(spark, f"jdbc:derby:{path};create=true")

    def exists(self, table: str) -> bool:
        schema, _, name = table.rpartition(".")
        with self._transaction() as connection:
            schema = schema or connection.getSchema()
            with closing(
                connection.getMetaData().getTables(None, schema, name, None)
            ) as tables:
                # getTables treats underscores as wildcards, so check for an exact match.
                while tables.next():
                    if tables.getString("TABLE_NAME") == name:
                        return True
        return False

    def create_table(
        self, table: str, column_specs: Sequence[Row], if_exists: str = "replace"
    ) -> None:
        """Create an empty table, including its primary key, from :func:`sql_columns` output."""
        self._execute(*self._creation(table, column_specs, if_exists))

    def load(
        self,
        table: str,
        rows: DataFrame,
        if_exists: str = "append",
        column_specs: Sequence[Row] | None = None,
    ) -> int:
        """Load ``rows`` atomically, matching columns by name, and return the row count.

        ``if_exists`` selects whether to append, replace or fail when the table exists. A new table
        is created from ``column_specs``, which by default are inferred and sized to fit ``rows``.
        """
        statements = []
        if if_exists != "append" or not self.exists(table):
            validate_load_mode(if_exists, table, self.exists)
            statements = self._creation(
                table, column_specs or sql_columns(rows).collect(), if_exists
            )
        column_list = ", ".join(map(_quote_identifier, rows.columns))
        with self._staged(table, rows) as (staging_table, count):
            insert_sql = f"INSERT INTO {_quote_table_name(table)} ({column_list}) SELECT {column_list} FROM {staging_table}"
            self._execute(*statements, insert_sql)
        return count

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        update_columns: Sequence[str] | None = None,
    ) -> int:
        """Upsert ``rows`` by ``key`` with a standard SQL ``MERGE``; return the source row count."""
        validate_merge_keys(rows, key)
        if not self.exists(table):
            return self.load(table, rows)
        string_columns = {name for name, dtype in rows.dtypes if dtype == "string"}

        def source_expr(name: str) -> str:
            value = f"source.{_quote_identifier(name)}"
            # Spark stages strings as CLOB in Derby, and Derby cannot compare CLOB values.
            needs_cast = self._is_derby and name in key and name in string_columns
            return (
                f"CAST({value} AS VARCHAR({_DERBY_MAX_VARCHAR_LENGTH}))"
                if needs_cast
                else value
            )

        set_columns = [
            name for name in update_columns or rows.columns if name not in key
        ]
        merge_condition = " AND ".join(
            f"target.{_quote_identifier(name)} = {source_expr(name)}" for name in key
        )
        assignments = ", ".join(
            f"{_quote_identifier(name)} = {source_expr(name)}" for name in set_columns
        )
        column_list = ", ".join(map(_quote_identifier, rows.columns))
        value_list = ", ".join(map(source_expr, rows.columns))
        with self._staged(table, rows) as (staging_table, count):
            self._execute(
                f"MERGE INTO {_quote_table_name(table)} target USING {staging_table} source ON {merge_condition} "
                + (
                    f"WHEN MATCHED THEN UPDATE SET {assignments} "
                    if assignments
                    else ""
                )
                + f"WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({value_list})"
            )
        return count

    def back_up(self, table: str, suffix: str | None = None) -> str:
        """Copy a table to ``<table>_backup_<suffix>`` within the database and return that name."""
        backup_table = (
            f"{table}_backup_{suffix or utc_now().strftime(BACKUP_TIME_FORMAT)}"
        )
        validate_load_mode("fail", backup_table, self.exists)
        self._execute(
            f"CREATE TABLE {_quote_table_name(backup_table)} AS SELECT * FROM {_quote_table_name(table)} WITH NO DATA",
            f"INSERT INTO {_quote_table_name(backup_table)} SELECT * FROM {_quote_table_name(table)}",
        )
        return backup_table

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, optionally in parallel by a numeric or date ``partition_column``."""
        options = {"preferTimestampNTZ": True, "fetchsize": _FETCH_SIZE}
        if partition_column:
            quoted_column = _quote_identifier(partition_column)
            lower_bound, upper_bound = self._first_row(
                f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {_quote_table_name(table)}"
            )
            if lower_bound is not None:
                options |= {
                    "partitionColumn": partition_column,
                    "numPartitions": self.connections,
                }
                options |= {"lowerBound": lower_bound, "upperBound": upper_bound}
        reader = self.spark.read.options(**options)
        df = reader.jdbc(
            self._url, _quote_table_name(table), properties=self._properties
        )
        # Clear column metadata so that declared lengths do not propagate downstream.
        return df.select(
            *(df[i].alias(c, metadata={}) for i, c in enumerate(df.columns))
        )

    @contextmanager
    def _staged(self, table: str, rows: DataFrame) -> Iterator[tuple[str, int]]:
        """Stage ``rows`` in the schema of ``table``; yield the staging table and its row count."""
        is_embedded = self._is_derby and not self._url.startswith("jdbc:derby://")
        if is_embedded and self.spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {JDBC_URL_KEY}"
            )
        schema, dot, _ = table.rpartition(".")
        staging_table = f"{schema}{dot}staging_{uuid.uuid4().hex}"
        expected_count = rows.count()
        writer = rows.write.options(
            batchsize=BATCH_SIZE, numPartitions=self.connections
        )
        try:
            for _ in range(_MAX_STAGING_ATTEMPTS):
                writer.jdbc(
                    self._url,
                    _quote_table_name(staging_table),
                    "overwrite",
                    self._properties,
                )
                (staged_count,) = self._first_row(
                    f"SELECT COUNT(*) FROM {_quote_table_name(staging_table)}"
                )
                if int(staged_count) == expected_count:
                    break
                logger.warning(
                    "staged %s rows for %s in place of %s",
                    staged_count,
                    table,
                    expected_count,
                )
            else:
                raise DataError(
                    f"could not stage exactly {expected_count} rows for {table}"
                )
            yield _quote_table_name(staging_table), expected_count
        finally:
            if self.exists(staging_table):
                self._execute(f"DROP TABLE {_quote_table_name(staging_table)}")

    def _creation(
        self, table: str, column_specs: Sequence[Row], if_exists: str
    ) -> list[str]:
        validate_load_mode(if_exists, table, self.exists)
        definitions = ", ".join(map(self._definition, column_specs))
        create_sql = f"CREATE TABLE {_quote_table_name(table)} ({definitions})"
        if not self.exists(table):
            return [create_sql]
        return (
            [f"DROP TABLE {_quote_table_name(table)}", create_sql]
            if if_exists == "replace"
            else []
        )

    def _definition(self, column_spec: Row) -> str:
        sql_type = column_spec.sql_type
        length = column_spec.max_length
        if length is not None and self._is_derby:
            sql_type = (
                f"VARCHAR({2 * length})"
                if 2 * length <= _DERBY_MAX_VARCHAR_LENGTH
                else "CLOB"
            )
        elif length is not None:
            sql_type = f"VARCHAR({length})"
        if sql_type == "CLOB":
            logger.warning(
                "%s is too long for Derby's VARCHAR, and is a CLOB",
                column_spec.column_name,
            )
        constraint = " NOT NULL PRIMARY KEY" if column_spec.is_primary_key else ""
        return f"{_quote_identifier(column_spec.column_name)} {sql_type}{constraint}"

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self._properties)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.execute(sql)

    def _first_row(self, query: str) -> list[str | None]:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_table_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))
