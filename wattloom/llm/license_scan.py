"""Detect license notices in documents using only built-in DataFrame functions.

Texts and templates are split into overlapping windows of word shingles. A template becomes a
candidate when one of its windows collides with a document window in any MinHash LSH band.
Candidates are verified by exact containment, the fraction of the template's shingles present in the
document. Windows are hashed and probed map-side in generated code, so only the few hits are
shuffled.
"""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lower,
    split,
    struct,
)

from wattloom.llm.frames import broadcast_if_small, document_key, stored, text_or_empty
from wattloom.llm.license_notices import NOTICES
from wattloom.sources.inputs import create_local_dataframe

SHINGLE_WORDS = 3
MAX_TEMPLATE_CHARACTERS = 2_000_000


@dataclass(frozen=True)
class Banding:
    """LSH settings: `window` size and `stride` in shingles, and `rows` MinHash values per band."""

    window: int = 4
    stride: int = 3
    rows: int = 1
    max_miss: float = 1e-4

    def __post_init__(self):
        if not 0 < self.stride < self.window:
            raise ValueError("windows must overlap")

    def least_similarity(self, n_shingles: int, min_containment: float) -> float:
        """Return a lower bound on the best window pair's Jaccard similarity if a template matches.

        Missing shingles split the remaining ones into contiguous runs. The bound comes from the
        text window and template window that cover as much of the longest run as the stride allows.
        """
        n_present = math.ceil(min_containment * n_shingles)
        run_length = math.ceil(n_present / (n_shingles - n_present + 1))
        overlap = min(
            run_length, self.window, (run_length + self.window - self.stride + 1) // 2
        )
        return overlap / (self.window + min(n_shingles, self.window) - overlap)

    def n_bands(self, similarity: float) -> int:
        """Return the fewest bands that keep the false negative rate at `similarity` within `max_miss`."""
        collision_prob = similarity**self.rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.max_miss) / math.log1p(-collision_prob))
        )


def _words(text: Column) -> Column:
    """Split text into lowercase alphanumeric words, ignoring formatting and comment markers."""
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words_col: str) -> Column:
    words_expr = ", ".join(
        f"{words_col}[at + {offset}]" for offset in range(SHINGLE_WORDS)
    )
    start_words_expr = (
        f"slice({words_col}, 1, greatest(size({words_col}) - {SHINGLE_WORDS - 1}, 0))"
    )
    return expr(
        f"transform({start_words_expr}, (word, at) -> concat_ws(' ', {words_expr}))"
    )


def _band_keys(
    df: DataFrame, id_col: str, stride: int, banding: Banding, n_bands: int
) -> DataFrame:
    """Return `id_col` and `band_key` for each band of each window of `words`.

    Each MinHash function multiplies a 31-bit shingle hash by a random odd number and keeps the low
    32 bits.
    """

    def build_shingle_hash_expr(position: int) -> str:
        start_expr = f"least(opens + {position}, last)"
        words_expr = ", ".join(
            f"words[{start_expr} + {offset}]" for offset in range(SHINGLE_WORDS)
        )
        return f"shiftrightunsigned(xxhash64({words_expr}), 33) AS shingle{position}"

    def build_minhash_expr(row: int) -> str:
        hash_exprs = (
            f"(shingle{position} * factor{row}) & {2**32 - 1}"
            for position in range(banding.window)
        )
        return f"least({', '.join(hash_exprs)})"

    rng = random.Random(0)
    factor_exprs = (
        ", ".join(
            f"{rng.getrandbits(32) | 1}L AS factor{row}" for row in range(banding.rows)
        )
        for _ in range(n_bands)
    )
    bands_expr = (
        f"inline(array({', '.join(f'struct({band})' for band in factor_exprs)}))"
    )
    band_hash_expr = " ^ ".join(map(build_minhash_expr, range(banding.rows)))
    return (
        df.selectExpr(id_col, "words", f"size(words) - {SHINGLE_WORDS} AS last")
        .selectExpr(
            "*", f"explode(if(last < 0, array(), sequence(0, last, {stride}))) AS opens"
        )
        .selectExpr(id_col, *map(build_shingle_hash_expr, range(banding.window)))
        .selectExpr("*", bands_expr)
        .selectExpr(id_col, f"shiftleft(factor0, 32) ^ {band_hash_expr} AS band_key")
    )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return `doc_id`, `license`, `containment` and the best `template` for each license found.

    `notices` maps each license to its templates. Every template needs at least `SHINGLE_WORDS`
    words, and their total length must not exceed `MAX_TEMPLATE_CHARACTERS`. A template matches if
    the text contains at least `min_containment` of its distinct shingles, so licenses with nearly
    identical wording can only be distinguished by containment. The number of bands is derived from
    the template that is hardest to retrieve.

    Null, empty and very short texts never match. Duplicate rows are reported once, ids may be null,
    and other columns are ignored. Empty input produces an empty result.
    """
    template_entries = [
        (name, text) for name, texts in notices.items() for text in texts
    ]
    if (
        not 0
        < sum(len(text) for _, text in template_entries)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    templates = (
        create_local_dataframe(
            docs.sparkSession,
            (
                {"number": n, "license": name, "template": t}
                for n, (name, t) in enumerate(template_entries)
            ),
            "number int, license string, template string",
        )
        .withColumn("words", _words(col("template")))
        .withColumn("wanted", array_distinct(_shingles("words")))
    )
    shingle_counts = {size for (size,) in templates.select(F.size("wanted")).collect()}
    if 0 in shingle_counts:
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    n_bands = banding.n_bands(
        min(banding.least_similarity(n, min_containment) for n in shingle_counts)
    )
    lsh_index = _band_keys(templates, "number", 1, banding, n_bands).distinct()

    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    tokenized_docs = texts.select("key", _words(col("text")).alias("words"))
    candidates = (
        _band_keys(tokenized_docs, "key", banding.stride, banding, n_bands)
        .join(broadcast_if_small(stored(lsh_index)), "band_key")
        .groupBy("key")
        .agg(collect_set("number").alias("numbers"))
    )

    containment = F.size(array_intersect("found", "wanted")) / F.size("wanted")
    return (
        texts.join(broadcast_if_small(stored(candidates)), "key")
        .withColumn("words", _words(col("text")))
        .select("key", "numbers", _shingles("words").alias("found"))
        .select("key", "found", explode("numbers").alias("number"))
        .join(broadcast(templates.drop("words")), "number")
        .groupBy("key", "license")
        .agg(F.max(struct(containment.alias("containment"), "template")).alias("best"))
        .filter(col("best.containment") >= min_containment)
        .select(col("key.id").alias("doc_id"), "license", "best.*")
    )
