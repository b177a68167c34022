"""DataFrame helpers shared by the operators. None of them runs Python on executors."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from wattloom.llm.words import WHITESPACE_PATTERN
from wattloom.session import get_shared_dir

KEY_FIELD = "key struct<id long, version long>"
MAX_BROADCAST_ROWS = 1_000_000
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A unique directory for intermediate tables on shared storage, which survives executor loss.

    As a context manager, it deletes the directory on exit; nothing else writes to it. Use `stored`
    instead for tables that a returned DataFrame still reads.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/wattloom/interim/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and clean up the upstream shuffle files."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        conf = self._spark.conf
        original_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
        try:
            rows.write.parquet(path, compression="zstd")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, original_value)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a table in the shared directory, with no automatic cleanup."""
    return Scratch(rows.sparkSession).table(rows)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows it. Expects a narrow, materialized table."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. Single spaces do not need to be matched."""
    return regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")


def document_key() -> Column:
    """Build a key for joining results back to their text, even if ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("version")
    )


def nest_columns(docs_df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `columns`."""
    new_cols = (column.alias(name) for name, column in columns.items())
    return docs_df.select(struct("*").alias("row"), *new_cols)


def unnest_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, replacing any fields with the same name."""
    field_names = rows.schema["row"].dataType.names
    row_cols = {
        name.lower() if name.lower() in columns else name: rows["row"][name]
        for name in field_names
    }
    return rows.select(
        *(column.alias(name) for name, column in (row_cols | columns).items())
    )


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_examples` labelled ids.

    `labels_df` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and conflicts
    resolve to the lower label. The ids with the lowest hashes are selected, so the sample is
    deterministic. The limit bounds the size of the broadcast, which avoids shuffling the texts.
    """
    sampled_labels_df = (
        labels_df.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs_df.select("doc_id", "text").join(broadcast(sampled_labels_df), "doc_id")
