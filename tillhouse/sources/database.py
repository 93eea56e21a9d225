"""JDBC-backed store for the serving table and its views."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, encode, lit, octet_length, year
from pyspark.sql.types import StructType

from tillhouse.functions.amounts import is_finite
from tillhouse.schema import SALES_VIEWS, empty_dataframe
from tillhouse.sources.serving import SERVING_TABLE, ServingStore
from tillhouse.sources.workspace import new_temp_path, is_local_mode

CONNECTION_SETTINGS = "spark.tillhouse.jdbc."
BATCH_SIZE = 10_000
MAX_CONNECTIONS = 8

_LOAD_ATTEMPTS = 3
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
# CLOB columns cannot be used in GROUP BY. This is the maximum VARCHAR length in Derby and Db2.
_GROUPABLE_LENGTH = 32_672
# JDBC would shift dates in the Julian-Gregorian cutover gap, and SQL supports only this range of years.
_CALENDAR_GAP = ("1582-10-05", "1582-10-14")
_SQL_YEARS = (1, 9999)
# Databases whose floating-point columns support NaN and infinity.
_NON_FINITE_JDBC_PREFIXES = ("jdbc:postgresql:", "jdbc:h2:")
_HEX_DIGITS = "0123456789abcdef"

log = logging.getLogger(__name__)


def configured_connection(spark: SparkSession) -> dict[str, str]:
    """The JDBC options set as ``spark.tillhouse.jdbc.url``, ``.user`` and so on; empty if there are none."""
    return {
        key.removeprefix(CONNECTION_SETTINGS): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(CONNECTION_SETTINGS)
    }


def embedded_connection(spark: SparkSession) -> dict[str, str]:
    """Return JDBC options for a new embedded Apache Derby database, for trial loads.

    Derby runs in Spark's JVM with no server or open port. Other processes cannot reach it, so local mode is required.
    """
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CONNECTION_SETTINGS}url to a database that all executors can reach"
        )
    derby_dir = Path(urlparse(new_temp_path(spark, "derby")).path)
    derby_dir.mkdir(parents=True)
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", str(derby_dir / "derby.log")
    )
    # Derby cannot compare CLOB values, so predicate pushdown must be disabled.
    return {
        "url": f"jdbc:derby:{derby_dir / 'database'};create=true",
        "pushDownPredicate": "false",
    }


class DatabaseStore(ServingStore):
    """A serving table in the default schema of a JDBC database.

    ``jdbc_options`` holds Spark's JDBC options: ``url`` and any others the database requires, such
    as ``user`` and ``password``. Reads and writes use up to ``max_connections`` concurrent tasks.
    Reads are partitioned by the last character of the string column ``split_by``. Purchase IDs
    are unique, so unlike dates or amounts they give balanced partitions even on skewed data.
    """

    def __init__(
        self,
        spark: SparkSession,
        jdbc_options: Mapping[str, str],
        table: str = SERVING_TABLE,
        *,
        batch_size: int = BATCH_SIZE,
        max_connections: int = MAX_CONNECTIONS,
        split_by: str = "uniqueid",
    ) -> None:
        if not jdbc_options.get("url"):
            raise ValueError("the connection settings lack a JDBC url")
        super().__init__(spark, _validate_table_name(table))
        self._connection = dict(jdbc_options)
        self._batch_size = batch_size
        self._max_connections = max_connections
        self._split_by = split_by

    def ensure_table(self, schema: StructType) -> None:
        self._write(empty_dataframe(self.spark, schema), "ignore")

    def add_text_columns(self, column_names: Sequence[str]) -> None:
        """Add columns of the type that Spark's JDBC dialect uses for strings in this database."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        dialect = jvm_sql.jdbc.JdbcDialects.get(self._connection["url"])
        jdbc_type = jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            jvm_sql.types.DataTypes.StringType, dialect
        )
        with self._transaction() as statement:
            for name in column_names:
                statement.execute(
                    dialect.getAddColumnQuery(
                        self.table, name, jdbc_type.databaseTypeDefinition()
                    )
                )

    def reload_table(self, df: DataFrame) -> None:
        """Truncate the table and insert ``df`` in batches.

        Raises ``ValueError`` before truncating if the database would reject or alter any value:
        NaN, infinity, dates that JDBC cannot represent, or strings too long to store or group in full.

        Each task runs in its own transaction. A task that commits and is then retried after an
        executor loss inserts duplicates, so the row count is verified and the load is retried on
        a mismatch.
        """
        # Append an empty DataFrame to validate the schema before truncating.
        self._write(empty_dataframe(self.spark, df.schema), "append")
        expected = self._count_loadable(df)
        for _ in range(_LOAD_ATTEMPTS):
            with self._transaction() as statement:
                statement.execute(f"TRUNCATE TABLE {self.table}")
            self._write(df, "append")
            actual = self._stored_rows()
            if actual == expected:
                return
            log.warning(
                "%s holds %d rows after loading %d", self.table, actual, expected
            )
        raise RuntimeError(
            f"{self.table} holds {actual} rows instead of {expected} after {_LOAD_ATTEMPTS} loads"
        )

    def register_views(self) -> None:
        """Create or replace the sales views. String grouping follows the database's collation."""
        with self._transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            quote = metadata.getIdentifierQuoteString()
            column_exprs = _groupable_columns(statement, self.table)
            existing_views = _view_names(metadata, statement.getConnection())
            for view, column in SALES_VIEWS.items():
                if view in existing_views:
                    statement.execute(f"DROP VIEW {view}")
                statement.execute(
                    f"CREATE VIEW {view} ({quote}{column}{quote}, {quote}totalsales{quote}) AS "
                    f"SELECT {column_exprs[column]}, SUM({column_exprs['totalamount']}) FROM {self.table} "
                    f"GROUP BY {column_exprs[column]}"
                )

    def read(self, name: str | None = None) -> DataFrame:
        name = _validate_table_name(name or self.table)
        with self._transaction() as statement:
            column = _stored_columns(statement, name).get(self._split_by)
        predicates = (
            _partition_predicates(column.sql, self._max_connections)
            if column and self._max_connections > 1
            else None
        )
        options = {**self._connection, "fetchsize": str(self._batch_size)}
        return self.spark.read.jdbc(
            options.pop("url"), name, predicates=predicates, properties=options
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.format("jdbc").options(**self._connection)
        writer.save(
            mode=mode,
            dbtable=self.table,
            batchsize=self._batch_size,
            numPartitions=self._max_connections,
        )

    def _count_loadable(self, df: DataFrame) -> int:
        """Return the row count of ``df``, raising ``ValueError`` if any value cannot be stored unchanged."""
        with self._transaction() as statement:
            db_columns = _stored_columns(statement, self.table)
        allow_non_finite = self._connection["url"].startswith(_NON_FINITE_JDBC_PREFIXES)
        checks = [
            _is_unloadable(name, dtype, db_columns[name.lower()], allow_non_finite)
            for name, dtype in df.dtypes
        ]
        row_count, *invalid_counts = df.agg(
            F.count("*"), *map(count_if, checks)
        ).first()
        if violations := [
            f"{count} in {name}"
            for name, count in zip(df.columns, invalid_counts)
            if count
        ]:
            raise ValueError(
                f"{self.table} was left as it is; values that it cannot hold: {', '.join(violations)}"
            )
        return row_count

    def _stored_rows(self) -> int:
        with self._transaction() as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {self.table}")
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement for DDL and counts in one transaction, using Spark's own connection factory."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self._connection, "dbtable": self.table}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._connection["url"]
        )
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


class _StoredColumn(NamedTuple):
    sql: str
    type_name: str
    length: int


def _is_unloadable(
    name: str, dtype: str, db_column: _StoredColumn, allow_non_finite: bool
) -> Column:
    value = col(name)
    if dtype in ("float", "double") and not allow_non_finite:
        return value.isNotNull() & ~is_finite(value)
    if dtype == "date" or dtype.startswith("timestamp"):
        return value.cast("date").between(*_CALENDAR_GAP) | ~year(value).between(
            *_SQL_YEARS
        )
    if (
        dtype == "string"
        and re.search("CHAR|CLOB", db_column.type_name)
        and db_column.length > 0
    ):
        is_cast_by_view = (
            db_column.type_name == "CLOB" and name.lower() in SALES_VIEWS.values()
        )
        max_length = _GROUPABLE_LENGTH if is_cast_by_view else db_column.length
        # JDBC measures length in UTF-16 code units, for which the UTF-8 byte count is an upper bound.
        return (octet_length(value) > max_length) & (
            octet_length(encode(value, "UTF-16BE")) / 2 > max_length
        )
    return lit(False)


def _validate_table_name(table: str) -> str:
    """Return ``table``, raising ``ValueError`` unless it is a valid unquoted SQL identifier."""
    if not _IDENTIFIER_PATTERN.fullmatch(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def _stored_columns(statement: JavaObject, table: str) -> dict[str, _StoredColumn]:
    """Return a table's or view's column metadata by lowercase name. Quoted identifiers keep the database's case."""
    quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
    with closing(
        statement.executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
    ) as result_set:
        metadata = result_set.getMetaData()
        ordinals = {
            metadata.getColumnName(ordinal): ordinal
            for ordinal in range(1, metadata.getColumnCount() + 1)
        }
        return {
            name.lower(): _StoredColumn(
                f"{quote}{name}{quote}",
                metadata.getColumnTypeName(ordinal).upper(),
                metadata.getPrecision(ordinal),
            )
            for name, ordinal in ordinals.items()
        }


def _groupable_columns(statement: JavaObject, table: str) -> dict[str, str]:
    """Map each lowercase column name to a SQL expression that is valid in ``GROUP BY``."""
    return {
        name: (
            f"CAST({column.sql} AS VARCHAR({_GROUPABLE_LENGTH}))"
            if column.type_name == "CLOB"
            else column.sql
        )
        for name, column in _stored_columns(statement, table).items()
    }


def _partition_predicates(column: str, max_connections: int) -> list[str]:
    """Build JDBC partition predicates such that every row matches exactly one. Requires at least two connections."""
    count = min(max_connections, len(_HEX_DIGITS))
    predicates = [
        " OR ".join(f"{column} LIKE '%{digit}'" for digit in _HEX_DIGITS[i::count])
        for i in range(1, count)
    ]
    return [*predicates, f"{column} IS NULL OR NOT ({' OR '.join(predicates)})"]


def _view_names(metadata: JavaObject, connection: JavaObject) -> set[str]:
    names = set()
    with closing(
        metadata.getTables(connection.getCatalog(), connection.getSchema(), "%", None)
    ) as tables:
        while tables.next():
            if tables.getString("TABLE_TYPE") == "VIEW":
                names.add(tables.getString("TABLE_NAME").lower())
    return names
