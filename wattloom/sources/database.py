"""Write tables to a relational database and read query results from it over JDBC."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.sql import identifier
from wattloom.session import is_local, materialize_as_parquet

URL_SETTING = "spark.wattloom.database.url"

_STAGING_ATTEMPTS = 3


def quoted(name: str) -> str:
    """Quote a table or column name as a standard SQL identifier, preserving its case."""
    return '"' + name.replace('"', '""') + '"'


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    def build_column_expr(name: str, dtype: str) -> str:
        is_float = dtype in ("float", "double")
        return (
            f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            if is_float
            else name
        )

    return df.selectExpr(
        *(build_column_expr(identifier(name), dtype) for name, dtype in df.dtypes)
    )


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `properties` (user, password, etc.) are passed on unchanged."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Drop and recreate `table` from `df`. NaN and infinity become NULL.

        The staging table is swapped in within one transaction, so readers never see partial data.
        """
        with self._staged(df) as (connection, staging):
            self._swap_in(connection, staging, table)

    def append_table(
        self, df: DataFrame, table: str, load_id: str | None = None
    ) -> None:
        """Atomically append `df` to `table`, creating it if missing. NaN and infinity become NULL.

        A `load_id` makes the append idempotent: it is recorded in `<table>_loads` in the same
        transaction, and later appends with the same id are skipped.
        """
        timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp_ntz"}
        # Stage timestamps as strings so JDBC cannot shift them through the JVM's time zone.
        staging_df = df.withColumns(
            {name: df[name].cast("string") for name in timestamp_cols}
        )
        projection = ", ".join(
            (
                f"CAST(CAST({quoted(name)} AS VARCHAR(32)) AS TIMESTAMP) AS {quoted(name)}"
                if name in timestamp_cols
                else quoted(name)
            )
            for name in df.columns
        )
        with self._staged(staging_df) as (connection, staging):
            statement = connection.createStatement()
            query = f"SELECT {projection} FROM {staging}"
            if not self._has_table(connection, table):
                statement.execute(
                    f"CREATE TABLE {quoted(table)} AS {query} WITH NO DATA"
                )
            if load_id is None or self._is_new_load(
                connection, f"{table}_loads", load_id
            ):
                column_names = ", ".join(map(quoted, df.columns))
                statement.execute(
                    f"INSERT INTO {quoted(table)} ({column_names}) {query}"
                )
            statement.execute(f"DROP TABLE {staging}")

    def read_table(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table. Timestamps are returned as stored, without a time zone."""
        dtypes = self.query(spark, f"SELECT * FROM {quoted(table)}").dtypes
        timestamp_cols = [
            name for name, dtype in dtypes if dtype.startswith("timestamp")
        ]
        projection = ", ".join(
            (
                f"CAST({quoted(name)} AS VARCHAR(32)) AS {quoted(name)}"
                if name in timestamp_cols
                else quoted(name)
            )
            for name, _ in dtypes
        )
        df = self.query(spark, f"SELECT {projection} FROM {quoted(table)}", split_by)
        return df.withColumns(
            {name: df[name].cast("timestamp_ntz") for name in timestamp_cols}
        )

    def query(
        self, spark: SparkSession, sql: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a query result, optionally partitioned on the numeric or date column `split_by`."""
        subquery = f"({sql}) result_rows"
        reader = spark.read.option("fetchsize", 10_000)
        if split_by:
            col = quoted(split_by)
            bounds_query = (
                f"(SELECT MIN({col}) lowest, MAX({col}) highest FROM {subquery}) bounds"
            )
            bounds_df = spark.read.jdbc(
                self.url, bounds_query, properties=self.properties
            )
            lower_bound, upper_bound = bounds_df.first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=self.connections,
                )
        return reader.jdbc(self.url, subquery, properties=self.properties)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple]:
        """Write a staging table in parallel, then yield (connection, quoted name) in a transaction.

        A task is rerun if its executor is lost after committing, which duplicates its rows. The
        row count check detects this and retries with a new staging table.
        """
        spark = df.sparkSession
        expected_count = df.count()
        writer = _nullify_non_finite(df).write.options(
            numPartitions=self.connections, batchsize=10_000
        )
        for _ in range(_STAGING_ATTEMPTS):
            name = f"staging_{uuid.uuid4().hex}"
            try:
                writer.jdbc(self.url, quoted(name), properties=self.properties)
                with self._transaction(spark) as connection:
                    if self._count(connection, quoted(name)) == expected_count:
                        yield connection, quoted(name)
                        return
            finally:
                with self._transaction(spark) as connection:
                    if self._has_table(connection, name):
                        connection.createStatement().execute(
                            f"DROP TABLE {quoted(name)}"
                        )
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows; nothing was changed"
        )

    def _is_new_load(self, connection, log_table: str, load_id: str) -> bool:
        if not self._has_table(connection, log_table):
            column_ddl = "load_id VARCHAR(255) PRIMARY KEY"
            connection.createStatement().execute(
                f"CREATE TABLE {quoted(log_table)} ({column_ddl})"
            )

        def execute_dml(sql: str) -> int:
            with closing(connection.prepareStatement(sql)) as statement:
                statement.setString(1, load_id)
                return statement.executeUpdate()

        matched = execute_dml(
            f"UPDATE {quoted(log_table)} SET load_id = load_id WHERE load_id = ?"
        )
        return (
            not matched
            and execute_dml(f"INSERT INTO {quoted(log_table)} VALUES (?)") == 1
        )

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _swap_in(self, connection, staging: str, table: str) -> None:
        statement = connection.createStatement()
        if self._has_table(connection, table):
            statement.execute(f"DROP TABLE {quoted(table)}")
        if self.url.startswith("jdbc:derby:"):
            statement.execute(f"RENAME TABLE {staging} TO {quoted(table)}")
        else:
            statement.execute(f"ALTER TABLE {staging} RENAME TO {quoted(table)}")

    @staticmethod
    def _count(connection, quoted_table: str) -> int:
        query = f"SELECT COUNT(*) FROM {quoted_table}"
        with closing(connection.createStatement().executeQuery(query)) as result:
            result.next()
            return result.getLong(1)

    @staticmethod
    def _has_table(connection, table: str) -> bool:
        matches = connection.getMetaData().getTables(
            None, connection.getSchema(), table, None
        )
        with closing(matches):
            while matches.next():
                if matches.getString("TABLE_NAME") == table:
                    return True
        return False


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that scoring jobs can use as their prediction log."""

    database: Database
    name: str

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append and return the rows. One transaction ensures no request is partially written."""
        df = materialize_as_parquet(df)
        self.database.append_table(df, self.name, load_id)
        return df


def get_configured_database(
    spark: SparkSession, or_in_memory: bool = False
) -> Database:
    """Return the database for the JDBC URL in the session's `URL_SETTING` config.

    With `or_in_memory`, a local session with no URL falls back to a new in-memory Derby database.
    It is process-local, so it is never used on a cluster, where each executor would get its own.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(url)
    if not (or_in_memory and is_local(spark)):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:memory:wattloom_{uuid.uuid4().hex};create=true")
