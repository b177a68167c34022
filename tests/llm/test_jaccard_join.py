"""Tests for the Jaccard join, R-tree and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)
from wattloom.llm import jaccard_join, shingles
from wattloom.llm.components import connected_components
from wattloom.llm.count_tree import CountTree
from wattloom.llm.frames import Scratch
from wattloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from wattloom.llm.shingles import Similarity


def build_shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[i : i + width]) for i in starts)


def brute_force_similar_pairs(shingle_sets: dict, threshold_pct: int = 80) -> dict:
    return {
        (low, high): len(a & b) / len(a | b)
        for (low, a), (high, b) in combinations(sorted(shingle_sets.items()), 2)
        if a and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b))
    }


def brute_force_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def rows():
    chain_words = generate_text("chain", 400).split()
    boilerplate = generate_text("boilerplate", 60)
    texts = [
        generate_text("first", 80),
        "Few Words",
        "few\nwords",
        "few words more",
        "É b",
        "é b",
    ]
    # 32/40 shingles is exactly at the threshold and 31/39 just below; both span two size levels.
    for seed, n_words in (("at", 44), ("below", 43), ("across", 39)):
        words = generate_text(seed, n_words).split()
        texts += [" ".join(words), " ".join(words[: -7 if seed == "across" else -8])]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        replace_random_words(generate_text("crowd", 132), n, n % 4) for n in range(60)
    ]
    texts += [f"{boilerplate} {generate_text(n, n)}" for n in range(1, 40)]
    texts += [
        replace_random_words(generate_text("long", 9000), n, 90 * n) for n in range(4)
    ]
    random.Random(2).shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize("block_sets", [3, 128])
def test_groups_match_brute_force_for_any_block_size(spark, rows, block_sets):
    shingle_sets = {
        doc_id: build_shingle_set(text) for doc_id, text in rows if doc_id is not None
    }
    component_ids = brute_force_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets)
    )
    actual = find_near_duplicate_groups(
        documents(spark, rows), block_sets=block_sets
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, len(build_shingle_set(text)), component_ids.get(doc_id))
        for doc_id, text in rows
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    first_ids = {}
    for doc_id, text in rows[:-1]:
        first_ids.setdefault(build_shingle_set(text, 3) or doc_id, doc_id)
    shingle_sets = {doc_id: key for key, doc_id in first_ids.items() if key != doc_id}
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), Similarity(3, 45), block_sets=16
    )
    assert {
        (row.low, row.high): row.jaccard for row in pairs_df.collect()
    } == brute_force_similar_pairs(shingle_sets, 45)
    assert {row.doc_id: row.class_id for row in members_df.collect()} == {
        doc_id: first_ids.get(build_shingle_set(text, 3) or doc_id)
        for doc_id, text in rows
    }


def test_large_groups_and_boilerplate_scale_linearly(spark, monkeypatch):
    search_counts = []
    original_search = jaccard_join._survivors

    def spy(tiles, *args):
        search_counts.append(tiles.count())
        return original_search(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_survivors", spy)
    near_duplicates = [
        replace_random_words(generate_text("original", 150), n, 1) for n in range(1500)
    ]
    boilerplate_texts = [
        f"{generate_text('boilerplate', 100)} own{n} {generate_text(n, 13 + n % 9)}"
        for n in range(1500)
    ]
    docs = documents(spark, list(enumerate(near_duplicates + boilerplate_texts)))
    actual = find_near_duplicate_groups(docs, block_sets=16).orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == [0] * 1500 + list(range(1500, 3000))
    assert sum(search_counts) < 5 * len(actual)


def spy_on_row_counts(func_name: str, monkeypatch) -> list[int]:
    row_counts = []
    original = getattr(jaccard_join, func_name)

    def spy(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(jaccard_join, func_name, spy)
    return row_counts


def make_overlapping_texts(text: str, n_words: int) -> list[str]:
    words = text.split()
    passages = (
        " ".join(words[i : i + n_words]) for i in range(0, len(words) // 2, n_words)
    )
    return [f"{passage} {generate_text(passage, 5)}" for passage in passages]


def test_frequently_quoted_pair_is_compared_once(spark, monkeypatch):
    search_counts = spy_on_row_counts("_survivors", monkeypatch)
    verify_counts = spy_on_row_counts("_verified", monkeypatch)
    text = generate_text("quoted", 1000)
    same_length_text = " ".join([*text.split()[-200:], generate_text("as long", 800)])
    texts = [
        *make_overlapping_texts(text, 25),
        same_length_text,
        text,
        replace_random_words(text, "copy", 3),
    ]
    result = find_near_duplicate_groups(
        documents(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert [row.component_id for row in result.collect()] == [*range(22), 21]
    assert (search_counts, verify_counts) == ([2 + 3], [2])


def test_shared_phrase_does_not_make_long_texts_candidates(spark, monkeypatch):
    search_counts = spy_on_row_counts("_survivors", monkeypatch)
    texts = [
        f"{generate_text(n, 10)} {generate_text(f'body {n}', 900)} {generate_text(n + 1, 10)}"
        for n in range(30)
    ]
    texts += [replace_random_words(text, "copy", 2) for text in texts]
    result = find_near_duplicate_groups(
        documents(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert [row.component_id for row in result.collect()] == [*range(30)] * 2
    assert search_counts == [len(texts)]


@pytest.mark.parametrize("n_common", [0, 700])
def test_finds_pairs_with_minimal_prefix_overlap(spark, monkeypatch, n_common):
    monkeypatch.setattr(shingles, "MAX_COMMON_SHINGLES", n_common)
    unigram_similarity, rng, texts = Similarity(width=1), random.Random(5), []
    for _ in range(100):
        words = [f"w{n}" for n in rng.sample(range(1000), rng.randrange(5, 250))]
        words.sort(key=lambda word: next(unigram_similarity.sets([word.encode()]))[0])
        # The second text omits as much of the prefix as the threshold allows, and other texts
        # rank first for the remaining prefix shingles.
        texts += [" ".join(words), " ".join(words[len(words) // 5 :])]
    rng.shuffle(texts)
    pairs_df, _ = find_similar_pairs(
        documents(spark, list(enumerate(texts))), unigram_similarity
    )
    shingle_sets = {
        doc_id: build_shingle_set(text, 1) for doc_id, text in enumerate(texts)
    }
    assert {
        (row.low, row.high): row.jaccard for row in pairs_df.collect()
    } == brute_force_similar_pairs(shingle_sets)


def test_groups_quoted_texts_correctly_with_edge_case_rows(spark):
    texts = []
    for seed in range(12):
        text = generate_text(seed, 60 + 40 * seed)
        texts += make_overlapping_texts(text, 6 + seed)
        texts += [replace_random_words(text, n, n * (seed + 2) // 4) for n in range(6)]
    random.Random(4).shuffle(texts)
    long_rows = [
        (doc_id, text) for doc_id, text in enumerate(texts) if len(text.split()) >= 60
    ]
    duplicate_id_row = (long_rows[0][0], long_rows[1][1])
    null_id_row = (None, long_rows[2][1])
    rows = [*with_edge_case_rows(texts), *long_rows[::3], duplicate_id_row, null_id_row]

    shingle_sets = {
        row: build_shingle_set(row[1]) for row in rows if row[0] is not None
    }
    edges = [(low[0], high[0]) for low, high in brute_force_similar_pairs(shingle_sets)]
    component_ids = brute_force_components(
        {doc_id for doc_id, _ in shingle_sets}, edges
    )
    component_by_text = {text: component_ids[doc_id] for doc_id, text in shingle_sets}
    actual = find_near_duplicate_groups(documents(spark, rows), block_sets=4).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, len(build_shingle_set(text)), component_by_text.get(text))
        for doc_id, text in rows
    )


def test_duplicate_id_with_different_texts_merges_groups(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_b),
        (4, generate_text(3, 100)),
        (None, text_a),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and {
        row.doc_id for row in deduped_df.collect()
    } == {1, 4, None}


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_count_tree_search_matches_brute_force_bound():
    rng = np.random.default_rng(0)
    points = rng.poisson(3, (12, 16))[rng.integers(12, size=700)] + rng.poisson(
        0.4, (700, 16)
    )
    overlap_bounds = np.minimum(points[:50, None], points).sum(axis=2)
    union_sizes = points[:50].sum(axis=1)[:, None] + points.sum(axis=1) - overlap_bounds
    expected = set(zip(*np.nonzero(100 * overlap_bounds >= 80 * union_sizes)))
    assert set(zip(*CountTree(points).search(points[:50], 80))) == expected
    assert 500 < len(expected) < 5000


@pytest.mark.parametrize("task_links", [2, 1000])
def test_connected_components_of_long_path_and_random_graph(spark, task_links):
    rng = random.Random(3)
    path = rng.sample(range(-20, 20), 40)
    edges = [*zip(path, path[1:]), *(rng.sample(range(100, 200), 2) for _ in range(70))]
    component_ids = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low long, high long"
    )
    with Scratch(spark) as scratch:
        actual = sorted(
            map(tuple, connected_components(edges_df, scratch, task_links).collect())
        )
    assert actual == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
