"""Tests for tokenization (against the reference tokenizer) and packing (placement, round trip)."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from wattloom.llm import tokens
from wattloom.llm.packing import (
    assemble_sequences,
    pack_pieces,
    place_by_sum_of_squares,
    tokenize_into_pieces,
)
from wattloom.llm.queries import build_packing_manifest

FRAGMENTS = [*" \n\t\r\x1c\x85  　|a1.'sé終🙂\x00", "<|endoftext|>", "'ll", " the"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(
    texts: list[str], tokenizer_path: str | None = None
) -> list[list[int]]:
    encoder = tokens.encoder_for(tokenizer_path or tokens.default_tokenizer_path())
    return [ids.tolist() for ids in encoder.encode([text.encode() for text in texts])]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_per_word_encoding_matches_reference_tokenizer(plain_ids, texts):
    assert encode_texts(texts) == [plain_ids(text) for text in texts]


def test_low_code_points_match_reference_with_cache_eviction(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 1000)
    for start in range(0, 0x3100, 0x700):
        texts = [
            f"a{c}b 1{c}2 .{c}  {c} {c}{c}\n"
            for c in map(chr, range(start, start + 0x700))
        ]
        assert encode_texts(texts) == [plain_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(tokenizer_path)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert encode_texts(["Two  Words", ""], tokenizer_path) == [expected, []]


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels: list[int]) -> int:
        return sum(n * n for level, n in Counter(fill_levels).items() if 0 < level < 20)

    lengths = random.Random(1).choices(range(1, 21), k=300)
    fill_levels = [0] * 301
    for length, (bin_id, offset) in zip(lengths, place_by_sum_of_squares(lengths, 20)):
        candidate_bins = {
            fill_levels.index(level) for level in fill_levels if level + length <= 20
        }
        min_cost = min(
            sum_of_squares(
                [*fill_levels[:i], fill_levels[i] + length, *fill_levels[i + 1 :]]
            )
            for i in candidate_bins
        )
        assert offset == fill_levels[bin_id]
        fill_levels[bin_id] += length
        assert fill_levels[bin_id] <= 20 and sum_of_squares(fill_levels) == min_cost
    with pytest.raises(ValueError, match="does not fit"):
        list(place_by_sum_of_squares([21], 20))


def test_packing_round_trip_preserves_all_tokens(spark, plain_ids):
    rows = with_edge_case_rows([generate_text(n, n % 70) for n in range(300)])
    pieces_df = tokenize_into_pieces(documents(spark, rows), window=128)
    packed_df = pack_pieces(pieces_df, window=128, shard_pieces=1000).cache()
    sequences = {
        row.sequence_id: (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens)
        for row in assemble_sequences(packed_df, window=128, pad_id=7).collect()
    }
    actual = Counter(
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            *sequences[p.sequence_id][0][p.offset :][: p.length],
        )
        for p in packed_df.collect()
    )
    encoded = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )
    assert all(
        ids[n_tokens:] == [7] * (128 - n_tokens) for ids, n_tokens in sequences.values()
    )
    assert sum(n_tokens for _, n_tokens in sequences.values()) == sum(
        len(ids) for _, ids in encoded
    )


def test_packing_is_contiguous_dense_and_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, n * 37 % 500)) for n in range(1500)]
    first, second = (
        sorted(build_packing_manifest(documents(spark, rows, n)).collect())
        for n in (1, 4)
    )
    assert first == second
    fill_levels = defaultdict(int)
    for piece in sorted(first, key=lambda piece: piece.offset):
        assert piece.offset == fill_levels[piece.sequence_id]
        fill_levels[piece.sequence_id] += piece.length
    assert max(fill_levels.values()) <= 2048 and sum(
        fill_levels.values()
    ) > 0.97 * 2048 * len(fill_levels)


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    input_dfs = (
        spark.range(2900, numPartitions=n).selectExpr("3L AS length") for n in (1, 4)
    )
    first, second = (
        sorted(pack_pieces(df, 9, shard_pieces=300).collect()) for df in input_dfs
    )
    assert first == second and len(set(first)) == 2900
    shard_sizes = Counter(piece.sequence_id % 10 for piece in first)
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 450


def test_empty_input(spark):
    assert build_packing_manifest(documents(spark, [])).isEmpty()
