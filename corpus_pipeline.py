"""Pipeline that turns raw documents into packed training sequences using `wattloom.llm` operators.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wattloom.llm.frames import nest_columns, stored, unnest_columns
from wattloom.llm.jaccard_join import drop_near_duplicates
from wattloom.llm.line_dedup import drop_shared_lines
from wattloom.llm.queries import (
    build_packing_manifest,
    read_documents,
    read_quality_labels,
    build_standard_mixture,
)
from wattloom.llm.quality_rules import apply_quality_rules, learn_quality_rules


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Expose only `doc_id` and `text`, nesting the rest so operator outputs can't overwrite them."""
    return nest_columns(docs, doc_id=col("doc_id"), text=col("text"))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    rules = learn_quality_rules(docs, read_quality_labels(spark, sf_dir))
    return unnest_columns(
        apply_quality_rules(_nest_extra_columns(docs), rules).filter("kept")
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove shared lines and recompute `n_chars`. Rows are kept even if their text ends up empty."""
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return unnest_columns(
        drop_shared_lines(_nest_extra_columns(docs)), **updated_columns
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the minimum ID in each near-duplicate group. Texts with no words are never grouped."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch it is sampled in. Documents with no words are dropped."""
    return build_standard_mixture(docs).corpus(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates. Null text yields only the EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", strip_shared_lines),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
