"""Split a corpus into reference passages, partitioned to co-locate identical word windows.

A window's *anchor* is its minimizer: the minimum hash of its shorter n-grams. Identical windows
have the same anchor, and adjacent windows usually do. Windows whose anchor occurs only once cannot
repeat, which prunes most of a corpus. The rest get their anchor's partition key, `home`, derived
from one of its occurrences. Repeated spans are therefore shuffled as whole passages, and each
remaining window belongs to exactly one passage.

A hot anchor would cause unbounded partition skew, so its passages get a null `home`. They are
deduplicated, then exploded into individual windows that are partitioned by content hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, sort_array, struct, xxhash64

from wattloom.llm.frames import KEY_FIELD, Scratch
from wattloom.llm.tasks import map_texts
from wattloom.llm.words import (
    Words,
    find_sorted,
    find_duplicate_values,
    to_utf8_bytes,
    hash_windows,
)

_HOME_WORDS = 2048


class AnchorSpans(NamedTuple):
    """Runs of windows sharing an anchor. Each covers words [first, end) of the text at index `text`."""

    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    echoed: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def stretches(words: Words, window_size: int) -> AnchorSpans:
    """Group consecutive windows by anchor. `echoed` flags anchors that repeat within this batch."""
    ngram_size = (window_size + 2) // 3
    ngrams = hash_windows(words.hashes, ngram_size).view(np.int64)
    anchors = _sliding_minimum(ngrams, window_size - ngram_size + 1)
    rows = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    starts = np.flatnonzero(rows[: len(anchors)] == rows[window_size - 1 :])
    anchors, rows = anchors[starts], rows[starts]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    rows, anchors, offsets = (
        rows[is_first],
        anchors[is_first],
        words.offsets[rows[is_first]],
    )
    is_repeated = find_sorted(find_duplicate_values(ngrams), anchors) >= 0
    return AnchorSpans(
        rows,
        starts[is_first] - offsets,
        starts[is_last] + window_size - offsets,
        anchors,
        is_repeated,
    )


def _route_anchor_spans(
    texts: DataFrame, window_size: int, skew_threshold: int, scratch: Scratch
) -> DataFrame:
    """Collect each document's spans with a repeated anchor into `stretches`, sorted and with `home`."""

    def extract_anchor_spans(batch: pa.RecordBatch) -> dict:
        spans = stretches(Words(to_utf8_bytes(batch["text"])), window_size)
        return spans._asdict() | {"key": batch["key"].take(spans.text)}

    schema = f"{KEY_FIELD}, first int, end int, anchor long, echoed boolean"
    anchor_spans = scratch.table(map_texts(texts, extract_anchor_spans, schema))
    block_id = expr(f"shiftleft(xxhash64(key), 20) | (first div {_HOME_WORDS})")
    partition_keys = scratch.table(
        anchor_spans.groupBy("anchor")
        .agg(
            count("*").alias("uses"),
            F.max("echoed").alias("echoed"),
            F.min(block_id).alias("home"),
        )
        .filter("uses > 1 OR echoed")
        .selectExpr("anchor", f"if(uses <= {skew_threshold}, home, NULL) AS home")
    )
    sorted_spans = sort_array(collect_set(struct("first", "end", "home")))
    return (
        anchor_spans.join(partition_keys, "anchor")
        .groupBy("key")
        .agg(sorted_spans.alias("stretches"))
    )


def _merge_adjacent_spans(spans: list[dict], window_size: int) -> Iterator[dict]:
    """Merge spans that have consecutive windows and the same non-null `home`."""
    current = spans[0]
    for span in spans[1:]:
        is_adjacent = span["first"] == current["end"] - window_size + 1
        if is_adjacent and span["home"] is not None and span["home"] == current["home"]:
            current["end"] = span["end"]
        else:
            yield current
            current = span
    yield current


def find_passage_occurrences(
    texts: DataFrame, window_size: int, skew_threshold: int, scratch: Scratch
) -> DataFrame:
    """Return passage occurrences that may contain repeats: `key`, `start`, `passage` id, `home`, `text`.

    An anchor is hot if it has more than `skew_threshold` spans.
    """

    def extract_passages(batch: pa.RecordBatch) -> dict:
        rows = []
        columns = {"start": [], "passage": [], "home": [], "text": []}
        for row, (text, spans) in enumerate(
            zip(to_utf8_bytes(batch["text"]), batch["stretches"].tolist())
        ):
            words = text.split()
            for span in _merge_adjacent_spans(spans, window_size):
                passage = b" ".join(words[span["first"] : span["end"]])
                rows.append(row)
                columns["start"].append(span["first"])
                columns["passage"].append(xxhash.xxh3_128_digest(passage))
                columns["home"].append(span["home"])
                columns["text"].append(passage)
        return columns | {"key": batch["key"].take(pa.array(rows, pa.int64()))}

    with_spans = texts.join(
        scratch.table(_route_anchor_spans(texts, window_size, skew_threshold, scratch)),
        "key",
    )
    return map_texts(
        with_spans,
        extract_passages,
        f"{KEY_FIELD}, start int, passage binary, home long, text binary",
    )


def explode_windows(passages: DataFrame, window_size: int) -> DataFrame:
    """Explode passages into sliding windows, each a new passage at offset `start` in its `parent`."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        rows, starts, texts = [], [], []
        for row, words in enumerate(map(bytes.split, to_utf8_bytes(batch["text"]))):
            for start in range(len(words) - window_size + 1):
                rows.append(row)
                starts.append(start)
                texts.append(b" ".join(words[start : start + window_size]))
        rows = pa.array(rows, pa.int64())
        return {
            "parent": batch["passage"].take(rows),
            "start": starts,
            "passage": [xxhash.xxh3_128_digest(text) for text in texts],
            "text": texts,
            "copies": batch["copies"].take(rows),
        }

    schema = "parent binary, start int, passage binary, text binary, copies long"
    return map_texts(passages, extract_windows, schema).withColumn(
        "home", xxhash64("passage")
    )
