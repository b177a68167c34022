"""Byte-level BPE tokenization that caches token ids to encode each distinct word only once."""

import json
import os
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_KNOWN_BYTES = 16 << 20

# Byte-level BPE's pre-tokenization pattern, and the bytes it maps to their own code points.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# UTF-8 lead bytes of the two- and three-byte ranges that contain Unicode whitespace.
_SPACE_LEAD_OF_TWO = 0xC2
_SPACE_LEADS_OF_THREE = (0xE1, 0xE3)
# Outside these stable blocks, libraries built on different Unicode versions may split differently.
_UNSAFE_CHARACTER_PATTERN = (
    r"[^\x{0000}-\x{052F}\x{2000}-\x{206F}\x{3040}-\x{30FF}\x{4E00}-\x{9FA5}]"
)
# Texts are always split between these two characters, so no chunk contains this sequence.
_CHUNK_SEPARATOR = "| "


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _split_into_chunks(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace; return the chunks and the index of each text's first chunk.

    The split pattern never joins a character to trailing whitespace, so chunks can be encoded
    independently. Texts are never split after a character that might itself be whitespace.
    """
    data = b"".join([b"   ", *texts])
    codes = np.frombuffer(data, np.uint8)
    splits = np.flatnonzero((codes[3:] == 0x20) | (codes[3:] == 0x0A)) + 3
    low, high = _SPACE_LEADS_OF_THREE
    lead_bytes = codes[splits - 3]
    is_safe = (codes[splits - 1] > 0x20) & (codes[splits - 2] != _SPACE_LEAD_OF_TWO)
    text_offsets = np.cumsum([3, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits[is_safe & ((lead_bytes < low) | (lead_bytes > high))]] = (
        is_boundary[text_offsets]
    ) = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, chunk_offsets.searchsorted(text_offsets)


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether a tokenizer only applies the split pattern and merges in token id order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or spec["normalizer"]
    ):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer["use_regex"],
        *(
            model[name]
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
    ]
    for token in spec["added_tokens"]:
        has_whitespace = token["content"].split() != [token["content"]]
        unsupported_options += [
            has_whitespace,
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
        ]
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))


def _build_tiktoken_encoding(
    vocabulary: dict[str, int], separator_id: int
) -> tiktoken.Encoding:
    extra_code_points = count(256)
    char_to_byte = {
        chr(b if b in _PRINTABLE_BYTES else next(extra_code_points)): b
        for b in range(256)
    }
    return tiktoken.Encoding(
        "chunks",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks={
            bytes(map(char_to_byte.get, token)): rank
            for token, rank in vocabulary.items()
        },
        special_tokens={_CHUNK_SEPARATOR: separator_id},
    )


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    For plain byte-level BPE, it keeps a bounded cache of token ids per word and encodes cache misses
    with tiktoken on the same vocabulary. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(self._tokenizer.to_str())
        self._added = [token["content"] for token in spec["added_tokens"]]
        self._ranks = None
        if _is_plain_byte_bpe(spec):
            vocabulary = self._tokenizer.get_vocab()
            self._separator_id = max(vocabulary.values()) + 1
            base_vocabulary = {
                token: rank
                for token, rank in vocabulary.items()
                if token not in self._added
            }
            self._ranks = _build_tiktoken_encoding(base_vocabulary, self._separator_id)
        self._words = pa.array([], pa.large_string())
        self._ids = self._encode_apart([])

    def _encode_apart(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _encode_joined(self, words: list[str]) -> pa.Array:
        joined = _CHUNK_SEPARATOR.join(["", *words, ""])
        ids = self._ranks.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self._separator_id
        offsets = np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_separator])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(words, _UNSAFE_CHARACTER_PATTERN)
        for token in self._added:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(words, token))
        fast_path_ids = self._encode_joined(
            words.filter(pc.invert(needs_fallback)).to_pylist()
        )
        ids = pa.concat_arrays(
            [
                fast_path_ids,
                self._encode_apart(words.filter(needs_fallback).to_pylist()),
            ]
        )
        return ids.take(pc.sort_indices(pc.sort_indices(needs_fallback)))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if self._ranks is None:
            encoded = self._encode_apart([text.decode() for text in texts])
            return [ids.values.to_numpy() for ids in encoded]

        chunks, first_chunk_indices = _split_into_chunks(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, chunks]).dictionary_encode()
        words = dict_encoded.dictionary
        word_indices = dict_encoded.indices[n_cached:]
        ids_by_word = pa.concat_arrays(
            [self._ids, self._encode_words(words[n_cached:])]
        )

        self._words, self._ids = words, ids_by_word
        if words.nbytes + ids_by_word.nbytes > _MAX_KNOWN_BYTES:
            used_indices = pc.unique(word_indices)
            self._words, self._ids = words.take(used_indices), ids_by_word.take(
                used_indices
            )

        ids = ids_by_word.take(word_indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_chunk_indices[1:]]
        )[:-1]


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return this process's cached encoder. The tokenizer file must exist on every executor."""
    return Encoder(path)
