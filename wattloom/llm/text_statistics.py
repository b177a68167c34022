"""Per-document text counts and the derived ratios used by the quality rules."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from wattloom.llm.tasks import text_udf
from wattloom.llm.words import (
    Words,
    find_sorted,
    find_duplicate_values,
    mark_run_starts,
    to_utf8_bytes,
)

REPEAT_WINDOW = 5

# Byte values included in each count. A UTF-8 character has exactly one byte outside 0x80-0xBF.
_COUNTED_BYTES = {
    "word_chars": [
        b for b in [*range(0x80), *range(0xC0, 0x100)] if not bytes([b]).isspace()
    ],
    "n_symbols": b"#*$%&|<>",
    "n_upper": range(ord("A"), ord("Z") + 1),
    "n_digits": b"0123456789",
    "n_stops": b".?",
    "n_exclamations": b"!",
}
_COUNTERS = np.array(
    [[b in byte_values for byte_values in _COUNTED_BYTES.values()] for b in range(256)],
    np.int64,
)
COUNTS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
)

# Each ratio's numerator and denominator.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
}


def _count_words_in_repeats(windows: np.ndarray) -> int:
    repeated = find_duplicate_values(windows)
    if not len(repeated):
        return 0
    starts = np.flatnonzero(find_sorted(repeated, windows) >= 0)
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _count(texts: pa.Array) -> Iterator[tuple]:
    texts = to_utf8_bytes(texts)
    words = Words(texts)
    for text, hashes, windows in zip(
        texts, words.by_text(), words.by_text(REPEAT_WINDOW)
    ):
        char_counts = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _COUNTERS
        )
        lines = [line for line in text.split(b"\n") if line.strip()]
        word_counts = np.bincount(
            np.cumsum(mark_run_starts(np.sort(hashes))), minlength=1
        )
        yield (
            len(hashes),
            *char_counts.tolist(),
            len(lines),
            len(lines) - len(set(lines)),
            _count_words_in_repeats(windows),
            len(word_counts) - 1,
            int(word_counts.max()),
        )


def text_counts(text: Column | str) -> Column:
    """Return a struct of `COUNTS` for the full text. All fields are 0 for null or empty text.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier line.
    `n_repeat_words` counts the words covered by five-word windows that repeat within the text.
    """
    return text_udf(_count, ", ".join(f"{name} long" for name in COUNTS))(text)


def compute_statistics(counts: Column) -> dict[str, Column]:
    """Return the word count and ratio columns by name. A ratio is 0 if its denominator is 0."""
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return ratios | {"n_words": counts["n_words"].cast("double")}
