"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    lit,
    row_number,
    sha2,
    trim,
)

from wattloom.llm.exact_dedup import find_exact_duplicates
from wattloom.llm.frames import collapse_whitespace
from wattloom.llm.jaccard_join import find_near_duplicate_groups
from wattloom.llm.license_scan import scan_licenses
from wattloom.llm.line_dedup import drop_shared_lines
from wattloom.llm.mixing import Mixture, compute_document_sizes, mix_sources
from wattloom.llm.packing import pack_pieces, tokenize_into_pieces
from wattloom.llm.quality_classifier import score_quality, train_quality_classifier
from wattloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wattloom.llm.substring_dedup import drop_repeated_spans
from wattloom.sources.inputs import read_with_stored_schema

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus."""
    return read_with_stored_schema(spark, data_dir, "documents")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `label` (1 for high quality, 0 for low quality)."""
    return read_with_stored_schema(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture that assigns `SOURCE_WEIGHTS` round-robin to the sources, sorted by name."""
    sizes = compute_document_sizes(docs)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return mix_sources(
        sizes, sizes.select("source").distinct().withColumn("weight", weight)
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    pieces = tokenize_into_pieces(docs).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces)


def mix_to_target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mixture."""
    return build_standard_mixture(read_documents(spark, data_dir)).usage()


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text counts for each document and apply the base and learned quality rules."""
    docs = read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, read_quality_labels(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = apply_quality_rules(docs, rules)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return build_packing_manifest(read_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 80% Jaccard similarity on five-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalised text."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in at least ten documents and return a digest of each remaining text."""
    deduplicated = drop_shared_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the well-known licenses whose notices appear in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated spans of at least 35 words and return a digest of each text's remaining words."""
    deduplicated = drop_repeated_spans(read_documents(spark, data_dir))
    digest = sha2(trim(collapse_whitespace(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a 20% holdout, then score every document."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    weights = train_quality_classifier(
        docs, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
