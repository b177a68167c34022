"""Document quality scoring with logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Shards train in parallel from the same state, and their updates are averaged after each pass. The
state and the model are both sized by `N_FEATURES`, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from wattloom.llm.frames import Scratch, sample_labelled_docs
from wattloom.llm.tasks import map_shards, text_udf
from wattloom.llm.words import (
    Words,
    mix64,
    mark_run_starts,
    to_utf8_bytes,
    hash_windows,
)

N_FEATURES = 1 << 18
# Feature layout: bias at index 0, then log2 word-count buckets, shape n-grams and word n-grams.
_FIRST_SHAPE, _FIRST_WORD = 64, 1 << 14
_NGRAM_WIDTHS = (1, 2)
_SHARD_EXAMPLES = 2048

_BYTE_KINDS = np.arange(256, dtype=np.uint64)
_BYTE_KINDS[ord("a") : ord("z") + 1] = _BYTE_KINDS[0x80:] = ord("a")
_BYTE_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_KINDS[ord("0") : ord("9") + 1] = ord("0")


def _compute_word_shapes(words: Words, word_rows: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its first and last character classes, plus a repeat flag.

    The flag is set if the word equals the previous word or ends a trigram seen earlier in the same
    text. Shapes let the model generalise to words that are not in the training data.
    """
    salted_hashes = words.hashes ^ mix64(word_rows.astype(np.uint64))
    trigrams = hash_windows(salted_hashes, 3)
    order = np.argsort(trigrams, kind="stable")
    repeat_flags = (~mark_run_starts(salted_hashes)).astype(np.uint64) << np.uint64(16)
    repeat_flags[order[~mark_run_starts(trigrams[order])] + 2] = 1 << 16
    first = _BYTE_KINDS[words.codes[words.starts]]
    last = _BYTE_KINDS[words.codes[words.ends - 1]]
    return mix64(repeat_flags | first << np.uint64(8) | last)


def extract_hashed_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix with one row per text, in COO format: (rows, features, values).

    Word n-grams and shape n-grams each form a unit vector of square-rooted relative frequencies.
    """
    words = Words(texts)
    text_rows = np.arange(len(texts))
    n_words = np.diff(words.offsets)
    word_rows = np.repeat(text_rows, n_words)
    ones = np.ones(len(texts))
    parts = [
        (text_rows, 0 * text_rows, ones),
        (text_rows, 1 + np.frexp(n_words)[1], ones),
    ]
    for tokens, low, high in (
        (_compute_word_shapes(words, word_rows), _FIRST_SHAPE, _FIRST_WORD),
        (words.hashes, _FIRST_WORD, N_FEATURES),
    ):
        flat_indices = []
        for width in _NGRAM_WIDTHS:
            features = low + (hash_windows(tokens, width) % np.uint64(high - low)).view(
                np.int64
            )
            ngram_rows = word_rows[: len(features)]
            flat_indices.append(
                (ngram_rows * N_FEATURES + features)[
                    ngram_rows == word_rows[width - 1 :]
                ]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, features = np.divmod(flat_indices, N_FEATURES)
        parts.append(
            (rows, features, np.sqrt(counts / np.bincount(rows, counts)[rows]))
        )
    return tuple(np.concatenate(column) for column in zip(*parts))


def _vectors(texts: pa.Array) -> Iterator[tuple[bytes, bytes]]:
    rows, features, values = extract_hashed_features(to_utf8_bytes(texts))
    order = np.argsort(rows, kind="stable")
    features = features[order].astype("<i4")
    values = values[order].astype("<f4")
    for start, end in pairwise(rows[order].searchsorted(np.arange(len(texts) + 1))):
        yield features[start:end].tobytes(), values[start:end].tobytes()


def _sigmoid(margin):
    return 0.5 * (1 + np.tanh(0.5 * margin))


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate `alpha`, smoothing `beta`, L1/L2 penalties and passes."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from adjusted gradient sums `z` and squared gradient sums `n`."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ):
        """Update the `z` and `n` rows of `state` in place with one training example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, features] = z + gradient - sigma * weights, new_n


def _compute_mean_update(
    examples: DataFrame, n_shards: int, state: np.ndarray, ftrl: FtrlParams
) -> pa.Table:
    """Train one pass per shard and average each feature's delta over the shards that updated it."""
    state_broadcast = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state_broadcast.value.copy()
        for example in shard.to_pylist():
            features = np.frombuffer(example["features"], "<i4")
            ftrl.learn(
                local_state,
                features,
                np.frombuffer(example["values"], "<f4"),
                example["label"],
            )
        delta_z, delta_n = local_state - state_broadcast.value
        updated = np.flatnonzero(delta_n)
        return pa.table(
            {"feature": updated, "z": delta_z[updated], "n": delta_n[updated]}
        )

    updates = map_shards(
        examples, n_shards, train_shard, "feature long, z double, n double"
    )
    # Sum as decimals so the result does not depend on the order in which shards arrive.
    mean_exprs = [
        expr(f"double(sum(CAST({x} AS decimal(18, 10)))) / count(*) AS {x}")
        for x in "zn"
    ]
    mean_update = updates.groupBy("feature").agg(*mean_exprs).toArrow()
    state_broadcast.destroy()
    return mean_update


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    ftrl: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Return weights fitted on at most `max_examples` labelled documents.

    `labels` has columns `doc_id` and `label`. Duplicate rows count as one example. If there are no
    examples, all weights are 0 and every text scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, max_examples)
    vector = text_udf(_vectors, "features binary, values binary")("text")
    state = np.zeros((2, N_FEATURES))
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.table(
            sample.select(
                xxhash64("doc_id", "text").alias("draw"), "label", vector.alias("v")
            )
            .select("draw", "label", "v.*")
            .distinct()
        )
        n_shards = math.ceil(examples.count() / _SHARD_EXAMPLES)
        for _ in range(ftrl.passes if n_shards else 0):
            update = _compute_mean_update(examples, n_shards, state, ftrl)
            state[:, update["feature"].to_numpy()] += (
                update["z"].to_numpy(),
                update["n"].to_numpy(),
            )
    return ftrl.weights(*state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `score`, the predicted probability of label 1, based only on each row's full text.

    Null and empty texts use only the bias and length features. Rows are scored independently with
    no shuffle, so duplicates get the same score. An existing `score` column is overwritten and all
    other columns are preserved.
    """
    weights_broadcast = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> np.ndarray:
        rows, features, values = extract_hashed_features(to_utf8_bytes(texts))
        return _sigmoid(
            np.bincount(rows, weights_broadcast.value[features] * values, len(texts))
        )

    return docs.withColumn("score", text_udf(score_batch, "double")("text"))
