"""A directory of typed Parquet tables, one per landed dataset."""

from collections.abc import Iterable
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.sql import identifier
from wattloom.session import map_concurrently, clone_case_sensitive_session
from wattloom.sources.files import Folder, escape_glob, partition_name

TABLE_COLUMN = "raw_table"


class RawTables:
    """Stores each table `x` with its own schema in the plain Parquet directory `raw_table=x`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def spark(self) -> SparkSession:
        """A case-sensitive session for raw table I/O, so source column names are preserved."""
        return clone_case_sensitive_session(self._spark)

    def write(self, rows: DataFrame) -> None:
        """Overwrite the data and schema of only the tables named in `TABLE_COLUMN`."""
        writer = rows.write.partitionBy(TABLE_COLUMN).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def write_one(self, table: str, rows: DataFrame) -> None:
        """Overwrite a single table. Unlike `write`, this reserves no column name."""
        path = f"{self.path}/{partition_name(self._spark, TABLE_COLUMN, table)}"
        rows.write.mode("overwrite").parquet(path)

    def empty(self, tables: Iterable[str]) -> None:
        """Truncate the given tables, skipping any that do not exist."""
        for path in self._locations(tables).values():
            empty_df = self.spark.createDataFrame([], self._scan(path).schema)
            empty_df.write.mode("overwrite").parquet(path)

    def names(self) -> list[str]:
        """List the table names."""
        return list(self._locations())

    def read(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given tables into a dict keyed by name, skipping any that do not exist."""
        paths = self._locations(tables)
        return dict(
            zip(paths, map_concurrently(self.spark, self._scan, paths.values()))
        )

    def register(self, table: str) -> None:
        """Register a table as a temporary view in the caller's session."""
        df = self._spark.read.parquet(escape_glob(self._locations()[table]))
        df.createOrReplaceTempView(identifier(table))

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(path))

    def _locations(self, tables: Iterable[str] | None = None) -> dict[str, str]:
        prefix = f"{TABLE_COLUMN}="
        paths = {
            unquote(entry.removeprefix(prefix)): f"{self.path}/{entry}"
            for entry in Folder(self._spark, self.path).names()
            if entry.startswith(prefix)
        }
        return (
            paths
            if tables is None
            else {name: paths[name] for name in tables if name in paths}
        )
