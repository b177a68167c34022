"""Word-shingle sets and the signatures used to generate candidates for a similarity join.

Prefix filtering (Chaudhuri et al., 2006) guarantees that, under any fixed ordering, sufficiently
similar sets share a shingle in their prefixes. Each shingle added to both prefixes raises that
overlap by one (Wang et al., 2012). Shingles are ordered by hash with common shingles last, so
boilerplate does not pair unrelated documents. The ordering affects performance, never results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from wattloom.llm.count_tree import count_vector
from wattloom.llm.frames import document_key
from wattloom.llm.tasks import map_texts, text_udf
from wattloom.llm.words import (
    Words,
    find_sorted,
    mark_run_starts,
    to_utf8_bytes,
    hash_windows,
)

MAX_COMMON_SHINGLES = 1 << 20
_COMMON_SHINGLE_THRESHOLD = 3
_COUNT_BATCH_BYTES = 6 << 20


@dataclass(frozen=True)
class Similarity:
    """Texts match if their `width`-word shingle sets have at least `min_percent` Jaccard similarity."""

    width: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("width must be positive and min_percent from 1 to 100")

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than `width` words is a single shingle. A text with no words has none.
        """
        words = Words([text.lower() for text in texts])
        for index, shingles in enumerate(words.by_text(self.width)):
            if not len(shingles):
                word_hashes = words.hashes[
                    words.offsets[index] : words.offsets[index + 1]
                ]
                shingles = hash_windows(word_hashes, max(len(word_hashes), 1))
            shingles = np.sort(shingles)
            yield shingles[mark_run_starts(shingles)]

    def prefix_length(self, size: int) -> int:
        """Return the maximum number of a set's shingles a match can lack, plus the prefix extension."""
        return size - self._smallest_partner(size) + self._extension(size)

    def min_shared(self, size: int) -> int:
        """Return the minimum prefix overlap required for a set of this size to match another."""
        return self._extension(self._smallest_partner(size))

    def _smallest_partner(self, size: int) -> int:
        return -(-size * self.min_percent // 100)

    def _extension(self, size: int) -> int:
        return min(3 + size // 64, self._smallest_partner(size))


def n_groups(level: int) -> int:
    """Return the count vector length for set sizes in `[2 ** level, 2 ** (level + 1))`.

    The overlap bound is only selective when each bucket holds few shingles.
    """
    return 1 << max(level - 1, 4)


def unpack_count_vector(level: int, size: int, counts: bytes) -> np.ndarray:
    """Decode a set's `counts` and sum its buckets down to the vector length for `level`."""
    item_bytes = len(counts) // n_groups(size.bit_length() - 1)
    return (
        np.frombuffer(counts, f"u{item_bytes}").reshape(-1, n_groups(level)).sum(axis=0)
    )


def _find_common_shingles(
    docs: DataFrame, similarity: Similarity
) -> dict[str, np.ndarray]:
    """Find up to `MAX_COMMON_SHINGLES` shingles that are frequent within batches of the corpus.

    Every text is scanned, but only shingles that are frequent within a batch are shuffled. Each is
    returned with its document frequency (`uses`) and minimum `doc_id` (`leader`) in those batches.
    """

    def count_frequent_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = list(similarity.sets(to_utf8_bytes(batch["text"])))
        shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets]).view(
            np.int64
        )
        distinct, counts = np.unique(shingles, return_counts=True)
        distinct = distinct[counts >= _COMMON_SHINGLE_THRESHOLD]
        counts = counts[counts >= _COMMON_SHINGLE_THRESHOLD]
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
        )
        indices = find_sorted(distinct, shingles)
        min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, indices[indices >= 0], doc_ids[indices >= 0])
        return {"shingle": distinct, "uses": counts, "leader": min_doc_ids}

    docs_with_ids = docs.selectExpr("bigint(doc_id) AS doc_id", "text AS text").filter(
        "doc_id IS NOT NULL"
    )
    common = (
        map_texts(
            docs_with_ids,
            count_frequent_shingles,
            "shingle long, uses long, leader long",
            _COUNT_BATCH_BYTES,
        )
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"), F.min("leader").alias("leader"))
        .orderBy(desc("uses"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return {name: common[name].to_numpy() for name in common.column_names}


def compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's shingle set signature: `key`, `digest`, `size`, `counts` vector and prefix.

    The prefix is stored as its `rare` shingles and the `leaders` (minimum document ids) of its
    common shingles. A set can only match if at least `needed` of its rare shingles appear in other
    prefixes. `n_common` is the number of common shingles in the full set.
    """
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        _find_common_shingles(docs, similarity)
    )

    def build_signatures(texts: pa.Array) -> Iterator[tuple]:
        common = common_broadcast.value
        for shingles in similarity.sets(to_utf8_bytes(texts)):
            size = len(shingles)
            signed_hashes = shingles.view(np.int64)
            prefix_length = similarity.prefix_length(size)
            indices = find_sorted(common["shingle"], signed_hashes)
            rare = signed_hashes[indices < 0][:prefix_length]
            indices = indices[indices >= 0]
            n_common = len(indices)
            indices = indices[
                np.argsort(common["uses"][indices], kind="stable")[
                    : prefix_length - len(rare)
                ]
            ]
            counts = count_vector(shingles, n_groups(size.bit_length() - 1))
            yield (
                xxhash.xxh3_128_digest(shingles.tobytes()),
                size,
                counts.astype(np.min_scalar_type(counts.max())).tobytes(),
                similarity.min_shared(size) - len(indices),
                rare,
                sorted(set(common["leader"][indices].tolist())),
                n_common,
            )

    prefix_fields = "needed int, rare array<long>, leaders array<long>, n_common long"
    schema = f"digest binary, size long, counts binary, {prefix_fields}"
    signatures = docs.select(
        document_key().alias("key"),
        text_udf(build_signatures, schema)("text").alias("set"),
    )
    return signatures.select("key", "set.*")
