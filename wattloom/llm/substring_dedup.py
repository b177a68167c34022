"""Exact substring deduplication: remove long repeated word sequences using suffix automata.

Candidate passages are partitioned into reference shards of bounded size (see `reference_shards`),
and executors build one automaton per shard. Text is streamed through the automata to compute
matching statistics, and maximal spans that meet the length threshold are removed.

If the measured reference size is within the broadcast limit, the automata are broadcast and
documents are matched map-side. Otherwise each passage is matched in the task that builds its
shard's automaton, and the spans are joined back. Both strategies return the same rows.
"""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wattloom.llm.frames import (
    Scratch,
    nest_columns,
    document_key,
    stored,
    unnest_columns,
)
from wattloom.llm.reference_shards import (
    find_passage_occurrences,
    explode_windows,
    stretches,
)
from wattloom.llm.suffix_automaton import SuffixAutomaton
from wattloom.llm.tasks import map_groups, text_udf
from wattloom.llm.words import Words, find_sorted, to_utf8_bytes

_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, spans array<struct<first int, end int>>"
)
_STREAM_BATCH_BYTES = 4 << 20


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    words: Words, spans_by_text: Iterable[Iterable[tuple[int, int]]]
) -> Iterator[tuple]:
    """Remove the given word spans and their trailing whitespace from each text."""
    for index, spans in enumerate(map(_merge_spans, spans_by_text)):
        word_starts = words.starts[words.offsets[index] : words.offsets[index + 1]]
        cursor = words.text_starts[index]
        text_end = words.text_starts[index + 1] - 1
        segments = []
        for start, end in spans:
            segments.append(words.data[cursor : word_starts[start]])
            cursor = word_starts[end] if end < len(word_starts) else text_end
        segments.append(words.data[cursor:text_end])
        yield b"".join(segments), len(word_starts), sum(
            end - start for start, end in spans
        ), spans


def _cut_known_spans(texts: pa.Array, spans: pa.Array) -> Iterator[tuple]:
    spans_by_text = (
        [(span["first"], span["end"]) for span in row or ()]
        for row in spans.to_pylist()
    )
    return _remove_spans(Words(to_utf8_bytes(texts)), spans_by_text)


def _remove_by_broadcast(reference: DataFrame, min_words: int) -> Column:
    """Broadcast every shard's automaton and return a column that removes repeats from `text`.

    The automata stay compressed, and a task loads one at a time. Each is paired with its anchors,
    so only the parts of a document that could match the shard are scanned.
    """

    def build_automaton(passages: list) -> Iterator[tuple]:
        automaton = SuffixAutomaton((row.text.split(), row.copies) for row in passages)
        anchors = np.unique(
            stretches(Words([row.text for row in passages]), min_words).anchor
        )
        yield anchors.tobytes(), zstandard.compress(pickle.dumps(automaton))

    shards = map_groups(
        reference, ["shard"], build_automaton, "anchors binary, automaton binary"
    ).collect()
    shards_broadcast = reference.sparkSession.sparkContext.broadcast(
        [tuple(shard) for shard in shards]
    )

    def remove_repeats(texts: pa.Array) -> Iterator[tuple]:
        words = Words(to_utf8_bytes(texts))
        anchor_spans = stretches(words, min_words)
        starts, ends = (
            words.offsets[anchor_spans.text] + pos
            for pos in (anchor_spans.first, anchor_spans.end)
        )
        spans = [[] for _ in texts]
        for anchors, compressed in shards_broadcast.value:
            matches = np.flatnonzero(
                find_sorted(np.frombuffer(anchors, np.int64), anchor_spans.anchor) >= 0
            )
            if not len(matches):
                continue
            automaton = pickle.loads(zstandard.decompress(compressed))
            for run in np.split(
                matches, np.flatnonzero(starts[matches[1:]] >= ends[matches[:-1]]) + 1
            ):
                passage = words.between(starts[run[0]], ends[run[-1]])
                offset = anchor_spans.first[run[0]]
                for start, end in automaton.repeated_spans(passage.split(), min_words):
                    spans[anchor_spans.text[run[0]]].append(
                        (offset + start, offset + end)
                    )
        return _remove_spans(words, spans)

    return text_udf(remove_repeats, _RESULT_SCHEMA, _STREAM_BATCH_BYTES)("text")


def _find_spans_by_shard(reference: DataFrame, min_words: int) -> DataFrame:
    """Find each passage's repeated spans in the task that builds its shard's automaton."""

    def find_shard_spans(passages: list) -> Iterator[tuple]:
        texts = [row.text.split() for row in passages]
        automaton = SuffixAutomaton(zip(texts, (row.copies for row in passages)))
        for row, words in zip(passages, texts):
            yield from (
                (row.passage, *span)
                for span in automaton.repeated_spans(words, min_words)
            )

    return map_groups(
        reference, ["shard"], find_shard_spans, "passage binary, first int, end int"
    )


def _shift_spans(spans: DataFrame, occurrences: DataFrame, key_expr: str) -> DataFrame:
    """Offset passage-relative spans by the `start` of each occurrence, keyed by `key_expr`."""
    joined = occurrences.join(spans, "passage")
    return joined.selectExpr(key_expr, "start + first AS first", "start + end AS end")


def _merge_spans_by_passage(spans: DataFrame) -> DataFrame:
    def merge_group(rows: list) -> Iterator[tuple]:
        return (
            (rows[0].passage, *span)
            for span in _merge_spans((row.first, row.end) for row in rows)
        )

    return map_groups(
        spans, ["passage"], merge_group, "passage binary, first int, end int"
    )


def _deduplicate_passages(passages: DataFrame, copies_agg: Column) -> DataFrame:
    return passages.groupBy("passage", "home", "text").agg(copies_agg.alias("copies"))


def drop_repeated_spans(
    docs: DataFrame,
    min_words: int = 35,
    shard_bytes: int = 256 << 10,
    max_broadcast_bytes: int = 16 << 20,
    crowd: int = 64,
) -> DataFrame:
    """Remove repeated spans from `text` and add `n_words`, `n_removed` and `spans` (word offsets).

    A word is removed if it is part of a sequence of `min_words` words that also occurs at any other
    position in the input, including in the same document. All occurrences are removed, even the
    first. Words are compared without normalisation.

    `shard_bytes` is the target size of the reference text per automaton. Automata are broadcast if
    the reference text totals at most `max_broadcast_bytes`. `crowd` is the skew threshold for hot
    anchors (see `reference_shards`). None of these three settings affects the results.

    Null text has no words and is returned as an empty string. Duplicate rows count as repeats, and
    ids may be null. Input columns are preserved unless an output has the same name. Empty input
    gives empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(document_key().alias("key"), col("text").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        occurrences = scratch.table(
            find_passage_occurrences(texts, min_words, crowd, scratch)
        )
        passages = scratch.table(_deduplicate_passages(occurrences, count("*")))
        windows = scratch.table(
            explode_windows(passages.filter("home IS NULL"), min_words)
        )
        reference = passages.filter("home IS NOT NULL").union(
            scratch.table(_deduplicate_passages(windows, F.sum("copies")))
        )
        n_bytes = reference.agg(F.sum(octet_length("text"))).first()[0] or 0
        shard = pmod(xxhash64("home"), lit(n_bytes // shard_bytes + 1))
        reference = reference.select(shard.alias("shard"), "passage", "text", "copies")

        if n_bytes <= max_broadcast_bytes:
            result = nest_columns(docs, kept=_remove_by_broadcast(reference, min_words))
        else:
            spans = scratch.table(_find_spans_by_shard(reference, min_words))
            hot_passage_spans = _merge_spans_by_passage(
                _shift_spans(spans, windows, "parent AS passage")
            )
            spans_by_doc = (
                _shift_spans(spans.union(hot_passage_spans), occurrences, "key")
                .groupBy("key")
                .agg(collect_set(struct("first", "end")).alias("spans"))
            )
            result = nest_columns(docs, key=document_key()).join(
                stored(spans_by_doc), "key", "left"
            )
            result = result.withColumn(
                "kept", text_udf(_cut_known_spans, _RESULT_SCHEMA)("row.text", "spans")
            )
    output_columns = result.schema["kept"].dataType.names
    return unnest_columns(
        result, **{name: result["kept"][name] for name in output_columns}
    )
