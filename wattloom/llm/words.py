"""Finding and hashing the words of many texts at once, inside tasks."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Regular expressions. `bytes.split` and `bytes.strip` know exactly the same six characters.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text's bytes; a null text is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one to one, so that every bit of a result depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every `width` consecutive word hashes. Fewer words than that have no window."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for offset in range(width):
        combined *= _GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark each value that differs from the one before it."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def find_sorted(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the place of each value in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    places = np.minimum(known.searchsorted(values), len(known) - 1)
    return np.where(known[places] == values, places, -1)


def find_duplicate_values(values: np.ndarray) -> np.ndarray:
    """Return, sorted, every occurrence of a value but its first."""
    ordered = np.sort(values)
    return ordered[~mark_run_starts(ordered)]


class Words:
    """The words of some texts, numbered through all of them.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `text_starts[t]` and has the
    words `offsets[t]` up to `offsets[t + 1]`.
    """

    def __init__(self, texts: list[bytes]):
        # The padding lets eight bytes be read from the start of any word.
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.codes = np.frombuffer(self.data, np.uint8)
        space = (self.codes == 0x20) | (self.codes - np.uint8(0x09) <= 0x0D - 0x09)
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.offsets = self.starts.searchsorted(self.text_starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        head = eight_bytes[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(lengths.astype(np.uint64) * _GAMMA ^ head)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            chunk = (
                eight_bytes[self.starts[longer] + done]
                & _BYTE_PREFIX_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ chunk)
            longer = longer[left > 8]
        for word in longer.tolist():
            hashes[word] = xxhash.xxh3_64_intdigest(self.between(word, word + 1))
        return hashes

    def by_text(self, width: int = 1) -> Iterator[np.ndarray]:
        """Yield, for each text, the hashes of its windows of `width` words."""
        hashes = hash_windows(self.hashes, width)
        for first, end in pairwise(self.offsets.tolist()):
            yield hashes[first : max(first, end - width + 1)]

    def between(self, first: int, end: int) -> bytes:
        """Return words `first` up to `end` with the white space between them."""
        return self.data[self.starts[first] : self.ends[end - 1]]
