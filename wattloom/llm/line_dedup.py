"""Remove boilerplate lines shared by many documents, such as menus and footers.

Python workers hash lines but never return text. A worker that returns tens of megabytes while its
next batch is pending fills the socket buffers in both directions, which can stall the task.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from wattloom.llm.frames import (
    KEY_FIELD,
    MAX_BROADCAST_ROWS,
    Scratch,
    nest_columns,
    document_key,
    stored,
    text_or_empty,
    unnest_columns,
)
from wattloom.llm.tasks import map_texts, text_udf
from wattloom.llm.words import to_utf8_bytes


def _line_hashes(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """Yield the 128-bit hashes of each text's normalized lines, with None for blank lines."""
    for text in to_utf8_bytes(texts):
        normalized_lines = map(bytes.strip, text.lower().split(b"\n"))
        yield [
            xxhash.xxh3_128_digest(line) if line else None for line in normalized_lines
        ]


def _hash_lines(docs: pa.RecordBatch) -> dict:
    return {"key": docs["key"], "hashes": list(_line_hashes(docs["text"]))}


def _find_by_broadcast(docs: DataFrame, shared_hashes: DataFrame) -> DataFrame:
    """Find the positions of shared lines by broadcasting their hashes, without shuffling text.

    The caller must check that `shared_hashes` is small enough to broadcast.
    """
    broadcast_hashes = docs.sparkSession.sparkContext.broadcast(
        set(shared_hashes.toArrow()["hash"].to_pylist())
    )

    def flag_shared_lines(texts: pa.Array) -> Iterator[list[bool]]:
        hash_set = broadcast_hashes.value
        return (
            [line_hash in hash_set for line_hash in doc_hashes]
            for doc_hashes in _line_hashes(texts)
        )

    rows = nest_columns(
        docs, flags=text_udf(flag_shared_lines, "array<boolean>")("text")
    )
    positions = array_compact(transform("flags", lambda flag, i: when(flag, i)))
    return rows.select(
        "row", size("flags").alias("n_lines"), positions.alias("positions")
    )


def _find_by_join(
    docs: DataFrame, lines: DataFrame, shared_hashes: DataFrame
) -> DataFrame:
    """Join each text with the positions of its shared lines, relying on Spark to handle skew."""
    drop_positions = lines.join(shared_hashes, "hash", "semi").groupBy("key")
    drop_positions = stored(
        drop_positions.agg(collect_set("position").alias("positions"))
    )
    rows = nest_columns(
        docs, key=document_key(), n_lines=size(split(text_or_empty(), "\n"))
    )
    rows = rows.join(drop_positions, "key", "left")
    return rows.withColumn("positions", coalesce("positions", array()))


def _remove_lines(rows: DataFrame) -> DataFrame:
    """Remove the lines at `positions` from each text of `n_lines` lines, and unnest the rows."""
    keep_positions = array_except(sequence(lit(0), col("n_lines") - 1), "positions")

    def join_remaining_lines(lines: Column) -> Column:
        return array_join(transform(keep_positions, lambda i: lines[i]), "\n")

    text = coalesce("row.text", lit(""))
    n_dropped = size("positions")
    # Bind the lines to a lambda argument so the text is split once, not once per retained line.
    cleaned_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return unnest_columns(
        rows,
        text=when(n_dropped > 0, cleaned_text).otherwise(text),
        n_lines=col("n_lines").cast("long"),
        n_dropped=n_dropped.cast("long"),
    )


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 10,
    max_broadcast_lines: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Remove shared lines from `text`, adding `n_lines` (the original count) and `n_dropped`.

    Lines are split on line feeds and normalized by trimming whitespace and lowercasing A-Z. A line
    that appears in at least `min_documents` documents is removed from all of them. Counting
    shuffles only hashes and uses map-side partial aggregation. If more than `max_broadcast_lines`
    distinct lines are shared, the texts are shuffled too; the result is the same.

    Blank lines are always kept. A null or empty text counts as one blank line and is returned as an
    empty string. Duplicate rows count as one document but are all returned, while different texts
    with the same id or a null id count separately. Other columns are preserved unless their names
    collide with an output column. Empty input produces an empty result.
    """
    texts = docs.select(document_key().alias("key"), "text")
    with Scratch(docs.sparkSession) as scratch:
        hashed_docs = scratch.table(
            map_texts(texts, _hash_lines, f"{KEY_FIELD}, hashes array<binary>")
        )
        lines = hashed_docs.select(
            "key", posexplode("hashes").alias("position", "hash")
        )
        lines = lines.filter(col("hash").isNotNull())
        doc_frequencies = (
            lines.select("hash", "key.*").distinct().groupBy("hash").count()
        )
        shared_hashes = scratch.table(
            doc_frequencies.filter(col("count") >= min_documents).select("hash")
        )
        if shared_hashes.count() <= max_broadcast_lines:
            return _remove_lines(_find_by_broadcast(docs, shared_hashes))
        return _remove_lines(_find_by_join(docs, lines, shared_hashes))
