"""Export results as CSV files and catalog tables for downstream tools."""

import re

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.columns import nan_to_null
from wattloom.sources.files import Folder, escape_glob

_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV export. Every part file has a header; null and NaN become empty fields.

    Raises `FileExistsError` if the path contains anything other than a previous export.
    """
    entries = Folder(df.sparkSession, path).names()
    if not all(map(_EXPORT_FILE_PATTERN.fullmatch, entries)):
        raise FileExistsError(f"{path} holds something other than a CSV export")
    nan_to_null(df).write.mode("overwrite").csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match the schema."""
    return spark.read.csv(
        escape_glob(path),
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def replace_catalog_table(df: DataFrame, table: str) -> None:
    """Overwrite the data and schema of a table in the session catalog, for use from SQL."""
    df.write.mode("overwrite").saveAsTable(table)
