"""JDBC storage for the trades, breach log and report tables.

String comparison varies by database: many ignore case or trailing spaces. Database predicates are
therefore only a pre-filter, and exact string matching is done in Spark. Row ids and audit
timestamps come from column defaults, so the jobs also work on tables that another application
created and still writes to.

JDBC reads and writes local timestamps in the JVM time zone. That zone must be the same across the
cluster, and be either UTC or the exchange's zone, so that no trade falls into a DST gap.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.clock import (
    DAY,
    SESSION_CLOSE,
    SESSION_OPEN,
    to_local_time,
    to_instant,
)
from deskwatch.functions.text import row_id
from deskwatch.limits import RULES
from deskwatch.schemas import (
    BREACH_SCHEMA,
    INPUT_SCHEMAS,
    MAX_BREACH_TYPE_LENGTH,
    MAX_NAME_LENGTH,
    REPORT_SCHEMA,
    SIDES,
    TRADE_SCHEMA,
)
from deskwatch.sources.constraints import ConstraintViolation
from deskwatch.sources.inputs import with_trade_date
from deskwatch.sources.scratch import create_scratch_folder

URL_SETTING = "spark.deskwatch.database.url"
TIME_COLUMN_SETTING = "spark.deskwatch.database.timeColumn"
OPTION_PREFIX = "spark.deskwatch.database.option."

# Keys include string lengths because many databases ignore trailing spaces in comparisons.
_TABLE_DDL = {
    "trades": [
        """CREATE TABLE trades (
            trade_id {name} NOT NULL, symbol {name} NOT NULL, trader_id {name} NOT NULL,
            trade_type {name} NOT NULL {side_check}, quantity INT NOT NULL,
            price DECIMAL(12,2) NOT NULL, trade_value DECIMAL(16,2) NOT NULL,
            {time_column} TIMESTAMP NOT NULL, created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP,
            id_length INT NOT NULL GENERATED ALWAYS AS (LENGTH(trade_id)) {stored},
            PRIMARY KEY (trade_id, id_length)
        )""",
        "CREATE INDEX trades_by_time ON trades ({time_column})",
    ],
    "breach_log": [
        """CREATE TABLE breach_log (
            breach_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, trade_id {name},
            symbol {name} NOT NULL, trader_id {name} NOT NULL, breach_type {kind} NOT NULL,
            breach_value DECIMAL(16,2), threshold DECIMAL(16,2),
            flagged_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP,
            id_length INT GENERATED ALWAYS AS (LENGTH(trade_id)) {stored} {reference}
        )""",
        "CREATE INDEX breaches_by_trade ON breach_log (trade_id)",
    ],
    "pnl_report": [
        """CREATE TABLE pnl_report (
            report_id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY,
            report_date DATE NOT NULL, trader_id {name} NOT NULL, symbol {name} NOT NULL,
            total_bought DECIMAL(16,2), total_sold DECIMAL(16,2), net_pnl DECIMAL(16,2),
            trade_count INT, breach_count INT, generated_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP,
            trader_length INT NOT NULL GENERATED ALWAYS AS (LENGTH(trader_id)) {stored},
            symbol_length INT NOT NULL GENERATED ALWAYS AS (LENGTH(symbol)) {stored},
            UNIQUE (report_date, trader_id, symbol, trader_length, symbol_length)
        )""",
    ],
}
_LENIENT_TYPES = {"name": "VARCHAR(255)", "kind": "VARCHAR(255)", "side_check": ""}
_DEFAULT_JDBC_OPTIONS = {
    "preferTimestampNTZ": "false",
    "batchsize": "5000",
    "fetchsize": "5000",
}

# A scratch database does not need to survive a crash, so trade durability for load speed.
_SCRATCH_DERBY_SETTINGS = {
    "derby.system.durability": "test",
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "4000",
    "derby.language.sequence.preallocator": "10000",
}


class Database:
    """JDBC client for the ``trades``, ``breach_log`` and ``pnl_report`` tables.

    Args:
        url: JDBC URL. The matching driver must be on Spark's classpath.
        options: additional JDBC options, such as ``user`` and ``password``.
        connections: maximum number of concurrent JDBC connections.
        time_column: name of the execution timestamp column in the trades table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        time_column: str = "trade_ts",
    ):
        self.spark = spark
        self.url = url
        self.options = {**_DEFAULT_JDBC_OPTIONS, **(options or {})}
        self.connections = connections
        self.time_column = time_column
        self._zone = spark._jvm.java.time.ZoneId.systemDefault().getId()

    @classmethod
    def configured(cls, spark: SparkSession) -> Self | None:
        """Build a database from the session config, or return None if no URL is set."""
        url = spark.conf.get(URL_SETTING, None)
        time_column = spark.conf.get(TIME_COLUMN_SETTING, "trade_ts")
        options = {
            name.removeprefix(OPTION_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(OPTION_PREFIX)
        }
        return cls(spark, url, options, time_column=time_column) if url else None

    def create_tables(self, strict: bool = True) -> None:
        """Create any missing tables and their keys. Existing tables are left unchanged.

        Args:
            strict: whether new tables also enforce valid sides and maximum name lengths.
        """
        # Derby counts some characters twice, and has only one kind of generated column.
        length_factor, stored_keyword = (
            (2, "") if self.url.startswith("jdbc:derby:") else (1, "STORED")
        )
        strict_types = {
            "name": f"VARCHAR({length_factor * MAX_NAME_LENGTH})",
            "kind": f"VARCHAR({length_factor * MAX_BREACH_TYPE_LENGTH})",
            "side_check": f"CHECK ({_exact_match_predicate('trade_type', SIDES)})",
        }
        ddl_params = {"time_column": self.time_column, "stored": stored_keyword}
        ddl_params |= strict_types if strict else _LENIENT_TYPES
        with self._transaction() as connection:
            for table, ddl_templates in _TABLE_DDL.items():
                existing_tables = _get_table_names(connection)
                if table not in existing_tables:
                    foreign_key = _foreign_key_clause(
                        connection, existing_tables.get("trades")
                    )
                    for template in ddl_templates:
                        statement = template.format(**ddl_params, reference=foreign_key)
                        connection.createStatement().execute(statement)

    def append_trades(self, trades: DataFrame) -> None:
        """Append trades atomically. A null ``created_at`` defaults to the current time."""
        df = trades.select(INPUT_SCHEMAS["trades"].names)
        # Use one timestamp for all tasks so that a retried task writes identical rows.
        df = df.withColumn("created_at", F.coalesce("created_at", F.localtimestamp()))
        self._append_once(df.withColumnRenamed("trade_ts", self.time_column), "trades")

    def import_breach_log(self, breach_log: DataFrame) -> None:
        """Import entries with new ids, then restart the identity column after the highest id."""
        existing_df = self._read_by_id("breach_log", "breach_id")
        new_df = breach_log.join(
            self._columns(existing_df, ["breach_id"]), "breach_id", "left_anti"
        )
        self._append_once(
            new_df.select(INPUT_SCHEMAS["breach_log"].names), "breach_log"
        )
        _, max_id = self._id_range("breach_log", "breach_id")
        self._execute(
            f"ALTER TABLE breach_log ALTER COLUMN breach_id RESTART WITH {max_id + 1}"
        )

    def replace_breaches(self, breaches: DataFrame, day: date) -> None:
        """Replace the rule breaches logged for trades on ``day`` with ``breaches``."""
        midnight = datetime.combine(day, time())
        delete_predicate = f"""{_exact_match_predicate("breach_type", RULES)} AND EXISTS (
            SELECT 1 FROM trades AS t
            WHERE t.trade_id = breach_log.trade_id
              AND LENGTH(t.trade_id) = LENGTH(breach_log.trade_id)
              AND {self._is_between(midnight, midnight + timedelta(days=1))})"""
        self._append_once(
            breaches.select(BREACH_SCHEMA.names),
            "breach_log",
            instead_of=delete_predicate,
        )

    def append_breaches(self, breaches: DataFrame) -> None:
        """Append breaches to the log atomically."""
        self._append_once(breaches.select(BREACH_SCHEMA.names), "breach_log")

    def append_report(self, report: DataFrame, day: date) -> None:
        """Append the report for ``day`` atomically.

        Raises:
            ConstraintViolation: if a report already exists for that day.
        """
        self._append_once(
            report.select(REPORT_SCHEMA.names),
            "pnl_report",
            unless_any=_report_date_predicate(day),
        )

    def read_all_trades(self) -> DataFrame:
        """Read all trades, partitioned into equal time ranges, one per connection."""
        column = self.time_column
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM trades) AS bounds"
        bounds_df = (
            self._reader()
            .jdbc(self.url, bounds_query)
            .selectExpr("string(low)", "string(high)")
        )
        low, high = bounds_df.first()
        reader = self._reader()
        if low:
            partition_options = {
                "lowerBound": low,
                "upperBound": high,
                "numPartitions": self.connections,
            }
            reader = reader.options(partitionColumn=column, **partition_options)
        df = reader.jdbc(self.url, "trades").withColumnRenamed(column, "trade_ts")
        return self._columns(df, INPUT_SCHEMAS["trades"].names)

    def read_trades(self, day: date) -> DataFrame:
        """Read the trades executed on ``day``."""
        df = self._read_by_time("trades", day).withColumnRenamed(
            self.time_column, "trade_ts"
        )
        return with_trade_date(self._columns(df, TRADE_SCHEMA.names).distinct())

    def read_breach_log(self, day: date) -> DataFrame:
        """Read the log entries for trades on ``day``.

        May include entries whose trade id matches only under the database's collation.
        """
        join_query = f"""(
            SELECT l.*, t.{self.time_column}
            FROM trades AS t JOIN breach_log AS l ON l.trade_id = t.trade_id) AS dated"""
        df = self._read_by_time(join_query, day)
        return self._columns(df, INPUT_SCHEMAS["breach_log"].names).distinct()

    def read_report(self, day: date) -> DataFrame:
        """Read the report for ``day``, partitioned into id ranges, one per connection."""
        report_query = (
            f"(SELECT * FROM pnl_report WHERE {_report_date_predicate(day)}) AS of_day"
        )
        df = self._read_by_id(report_query, "report_id")
        return self._columns(df, INPUT_SCHEMAS["stored_reports"].names)

    def _read_by_id(self, table: str, column: str) -> DataFrame:
        low, high = self._id_range(table, column)
        return self._reader().jdbc(self.url, table, column, low, high, self.connections)

    def _is_between(self, start: datetime, end: datetime) -> str:
        return f"{self.time_column} >= {{ts '{start}'}} AND {self.time_column} < {{ts '{end}'}}"

    def _read_by_time(self, table: str, day: date) -> DataFrame:
        """Read one day in parallel, splitting the trading session evenly across connections.

        The first and last partitions also cover the hours outside the session.
        """
        stride = (SESSION_CLOSE - SESSION_OPEN) // self.connections
        split_points = [SESSION_OPEN + stride * i for i in range(1, self.connections)]
        midnight = datetime.combine(day, time())
        bounds = [
            midnight + timedelta(microseconds=offset)
            for offset in (0, *split_points, DAY)
        ]
        predicates = [self._is_between(start, end) for start, end in pairwise(bounds)]
        return self._reader().jdbc(self.url, table, predicates=predicates)

    def _id_range(self, table: str, column: str) -> tuple[int, int]:
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) AS bounds"
        low, high = self._reader().jdbc(self.url, bounds_query).first()
        return low or 0, high or 0

    def _append_once(
        self,
        df: DataFrame,
        table: str,
        unless_any: str = "1 = 0",
        instead_of: str | None = None,
    ) -> None:
        """Insert the distinct rows of ``df`` in a single transaction.

        Raises ``ConstraintViolation`` if an existing row matches the ``unless_any`` predicate.
        Existing rows that match the ``instead_of`` predicate are deleted in the same transaction.

        Spark commits per task and may retry tasks, so rows are first written to a staging table.
        Deduplication uses a hash of each row's bytes, which preserves rows that are equal only
        under the database's collation.
        """
        staging_table = f"staged_{uuid4().hex}"
        columns = ", ".join(df.columns)
        self._execute(
            f"CREATE TABLE {staging_table} AS SELECT {columns}, CAST('' AS CHAR(32)) AS row_hash "
            f"FROM {table} WITH NO DATA"
        )
        try:
            self._insert(df.withColumn("row_hash", row_id(*df.columns)), staging_table)
            with self._transaction() as connection:
                statement = connection.createStatement()
                if statement.executeQuery(
                    f"SELECT 1 FROM {table} WHERE {unless_any}"
                ).next():
                    raise ConstraintViolation(
                        f"{table} already holds rows with {unless_any}"
                    )
                if instead_of:
                    statement.execute(f"DELETE FROM {table} WHERE {instead_of}")
                statement.execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} "
                    f"FROM (SELECT DISTINCT row_hash, {columns} FROM {staging_table}) AS staged"
                )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _insert(self, df: DataFrame, table: str) -> None:
        timestamp_columns = [
            name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        df = df.withColumns(
            {name: to_instant(name, self._zone) for name in timestamp_columns}
        )
        subsets = [df]
        if "breach_id" in df.columns:
            # Spark binds null strings as CLOBs, which some databases reject for a VARCHAR column.
            # Only imported log entries can contain null strings.
            trade_id_is_null = F.col("trade_id").isNull()
            subsets = [
                df.filter(~trade_id_is_null),
                df.filter(trade_id_is_null).drop("trade_id"),
            ]
        for subset_df in subsets:
            writer = subset_df.write.options(
                **self.options, numPartitions=self.connections
            )
            writer.jdbc(self.url, table, mode="append")

    def _columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select ``columns``, normalizing names to lowercase and timestamps to local time."""
        timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        df = df.withColumns(
            {name: to_local_time(name, self._zone) for name in timestamp_columns}
        )
        return df.select([F.col(name).alias(name) for name in columns])

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**self.options)

    def _execute(self, statement: str) -> None:
        with self._transaction() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            connection.setTransactionIsolation(
                java.sql.Connection.TRANSACTION_SERIALIZABLE
            )
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _exact_match_predicate(column: str, values: Sequence[str]) -> str:
    """Build an IN predicate, appending a sentinel so that trailing spaces are significant."""
    literals = ", ".join(f"'{value}.'" for value in values)
    return f"{column} || '.' IN ({literals})"


def _iter_result_set(result_set: JavaObject, column: str) -> Iterator[str]:
    while result_set.next():
        yield result_set.getString(column)


def _get_table_names(connection: JavaObject) -> dict[str, str]:
    """Map lowercase table names to their names in the database catalog."""
    result_set = connection.getMetaData().getTables(
        None, connection.getSchema(), "%", None
    )
    return {name.lower(): name for name in _iter_result_set(result_set, "TABLE_NAME")}


def _foreign_key_clause(connection: JavaObject, trades_table: str | None) -> str:
    """Build the breach log's foreign key clause from the trades table's actual primary key.

    The key is looked up because another application may have created the table.
    """
    result_set = trades_table and connection.getMetaData().getPrimaryKeys(
        None, connection.getSchema(), trades_table
    )
    primary_key = (
        {name.lower() for name in _iter_result_set(result_set, "COLUMN_NAME")}
        if trades_table
        else set()
    )
    columns = ", ".join(
        name for name in ("trade_id", "id_length") if name in primary_key
    )
    return f", FOREIGN KEY ({columns}) REFERENCES trades ({columns})" if columns else ""


def _report_date_predicate(day: date) -> str:
    return f"report_date = {{d '{day}'}}"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-process Derby database in a scratch folder. No server or port is needed.

    Other processes cannot connect to it, so it only works in local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"executors cannot reach an embedded database: set {URL_SETTING}"
        )
    path = create_scratch_folder(spark, "database").path.removeprefix("file:")
    settings = {
        **_SCRATCH_DERBY_SETTINGS,
        "derby.stream.error.file": f"{path}/derby.log",
    }
    for name, value in settings.items():
        spark._jvm.System.setProperty(name, value)
    try:
        yield Database(spark, f"jdbc:derby:{path}/data;create=true")
    finally:
        # Derby raises an exception even on a clean shutdown.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(
                f"jdbc:derby:{path}/data;shutdown=true"
            )
        for name in settings:
            spark._jvm.System.clearProperty(name)
