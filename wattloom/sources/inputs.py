"""Read input tables from a data directory, where each is stored as `<table>.parquet`."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.schema import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_with_stored_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with its stored schema, so missing columns are not filled with nulls."""
    return spark.read.parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = 8 << 30
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    Each micro-batch reads about `batch_bytes` of data, and always at least one file.
    """
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source requires a directory unless the path is a glob pattern.
        .parquet(table_path(data_dir, f"{{{table}}}"))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that.

    Useful before parsing or formatting text, which is CPU-heavy even for a few MB of Parquet.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as settings or results.

    Converting through Arrow produces a local relation, whose size is known to the optimizer.
    """
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
