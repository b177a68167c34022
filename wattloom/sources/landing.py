"""Read and write JSON Lines datasets in a landing directory.

Dataset `x` is stored as `x.json`, either a file or a directory of part files. Spark writes multiple
datasets in one job as `file=x.json` partitions; both layouts are read the same way. Datasets landed
monthly are further partitioned by `month=yyyy-MM`.
"""

import uuid
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from wattloom.functions.sql import literal
from wattloom.operators.columns import nan_to_null
from wattloom.session import get_shared_dir
from wattloom.sources.files import Folder, escape_glob, partition_name
from wattloom.sources.inputs import create_local_dataframe

SUFFIX = ".json"
DATASET_FILE_NAME_EXPR = f"concat(dataset, '{SUFFIX}')"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_non_blank(column: str) -> str:
    """Return a SQL predicate that checks whether `column` has a non-whitespace character."""
    return rf"{column} RLIKE r'\S'"


class LandingFolder:
    """A landing directory where each write overwrites only the datasets being written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def datasets(self) -> dict[str, str]:
        """Map each top-level dataset to its file or directory name."""
        entry_by_dataset = {}
        entries = Folder(self.spark, self.path).names()
        # Sort `file=` partitions last so they take precedence over a dataset's plain file.
        for entry in sorted(entries, key=lambda name: name.startswith("file=")):
            filename = (
                unquote(entry.removeprefix("file="))
                if entry.startswith("file=")
                else entry
            )
            if filename.endswith(SUFFIX):
                entry_by_dataset[filename.removesuffix(SUFFIX)] = entry
        return entry_by_dataset

    def write_lines(self, df: DataFrame, empty_datasets: Iterable[str] = ()) -> None:
        """Write (`dataset`, `line`) rows and overwrite `empty_datasets` with a blank line."""
        blanks = [{"dataset": dataset, "line": ""} for dataset in empty_datasets]
        df = df.unionByName(
            create_local_dataframe(self.spark, blanks, "dataset string, line string")
        )
        self._writer(df.selectExpr(f"{DATASET_FILE_NAME_EXPR} AS file", "line")).text(
            self.path
        )

    def write_months(
        self, df: DataFrame, empty_months: Iterable[tuple[str, str]] = ()
    ) -> None:
        """Like `write_lines`, but overwrite only the month partitions in `df` or `empty_months`."""
        blanks = [
            {"dataset": name, "month": month, "line": ""}
            for name, month in empty_months
        ]
        schema = "dataset string, month string, line string"
        df = df.unionByName(create_local_dataframe(self.spark, blanks, schema))
        output_df = df.selectExpr(f"{DATASET_FILE_NAME_EXPR} AS file", "month", "line")
        self._writer(output_df, "month").text(self.path)

    def months(self, dataset: str) -> list[str]:
        """List the month partitions that `write_months` has written for a dataset."""
        entry = partition_name(self.spark, "file", dataset + SUFFIX)
        names = Folder(self.spark, f"{self.path}/{entry}").names()
        return [
            name.removeprefix("month=") for name in names if name.startswith("month=")
        ]

    def read_lines(self, datasets: Iterable[str] | None = None) -> DataFrame:
        """Read the non-blank lines of some or all datasets in one scan, as `dataset` and `line`."""
        entries = self._entries(datasets)
        if not entries:
            return create_local_dataframe(self.spark, [], "dataset string, line string")
        if copies := self._copies_of_hidden(entries):
            return self.read_lines(entries.keys() - copies.datasets()).union(
                copies.read_lines()
            )
        # Derive each line's dataset from the path segment directly below the landing directory.
        segment_index = Folder(self.spark, self.path).depth() + 2
        segment_expr = (
            f"split_part(parse_url(_metadata.file_path, 'PATH'), '/', {segment_index})"
        )
        pairs = ", ".join(
            f"{literal(entry)}, {literal(name)}" for name, entry in entries.items()
        )
        dataset_expr = f"map({pairs})[url_decode(replace({segment_expr}, '+', '%2B'))]"
        df = self._reader().option("lineSep", "\n").text(self._paths(entries))
        return df.selectExpr(f"{dataset_expr} AS dataset", "value AS line").filter(
            is_non_blank("line")
        )

    def write_rows(self, df: DataFrame) -> None:
        """Write typed rows as JSON, partitioned by `dataset`.

        Column order and microsecond precision are preserved. Null and NaN become JSON null.
        """
        output_df = nan_to_null(df).selectExpr("*", f"{DATASET_FILE_NAME_EXPR} AS file")
        self._writer(output_df).options(**_JSON_OPTIONS).json(self.path)

    def read_rows(
        self, schema: str, datasets: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the output of `write_rows`, failing on any line that does not match the schema."""
        entries = self._entries(datasets)
        if not entries:
            return create_local_dataframe(self.spark, [], schema)
        if copies := self._copies_of_hidden(entries):
            visible_df = self.read_rows(schema, entries.keys() - copies.datasets())
            return visible_df.union(copies.read_rows(schema))
        reader = self._reader().options(mode="FAILFAST", **_JSON_OPTIONS).schema(schema)
        return reader.json(self._paths(entries))

    def _entries(self, datasets: Iterable[str] | None) -> dict[str, str]:
        entries = self.datasets()
        return (
            entries
            if datasets is None
            else {n: entries[n] for n in datasets if n in entries}
        )

    def _copies_of_hidden(self, entries: dict[str, str]) -> "LandingFolder | None":
        """Copy entries that Spark skips as hidden (`_` or `.` prefix) to the shared directory."""
        hidden_entries = [
            entry for entry in entries.values() if entry.startswith(("_", "."))
        ]
        if not hidden_entries:
            return None
        path = f"{get_shared_dir(self.spark)}/wattloom/interim/{uuid.uuid4().hex}"
        for entry in hidden_entries:
            Folder(self.spark, self.path).copy(entry, f"{path}/file={quote(entry)}")
        return LandingFolder(self.spark, path)

    def _paths(self, entries: dict[str, str]) -> list[str]:
        return [escape_glob(f"{self.path}/{entry}") for entry in entries.values()]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", "true")

    @staticmethod
    def _writer(df: DataFrame, *subpartition_cols: str) -> DataFrameWriter:
        writer = df.write.partitionBy("file", *subpartition_cols).mode("overwrite")
        return writer.option("partitionOverwriteMode", "dynamic")
