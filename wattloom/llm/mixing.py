"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled and concatenated into a word stream, which repeats every epoch
and is split into fixed-size blocks. Slot `k` of the mixture maps to the golden-ratio point
`k / phi mod 1` and goes to the source whose cumulative weight interval contains that point. A
source's n-th slot gets its n-th block. Any contiguous range of slots therefore approximates the
target proportions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from wattloom.llm.frames import (
    nest_columns,
    document_key,
    stored,
    text_or_empty,
    unnest_columns,
)
from wattloom.llm.words import WORD_PATTERN
from wattloom.operators.running import with_running_total_by_slice

_INVERSE_PHI = (math.sqrt(5) - 1) / 2


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `key`, `source` and word count `size`, materialized to avoid recounting."""
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return stored(
        docs.select(document_key().alias("key"), "source", word_count.alias("size"))
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    """Allocate the total word count by weight, capping each source at `max_epochs` times its size.

    Uses water-filling: sources reach their cap in order of size / weight, and capping a prefix of
    that order leaves a level of words per unit weight for the rest. The maximum level equals the
    result of iteratively redistributing the excess. The unpartitioned windows process only one row
    per source.
    """
    max_weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").alias("given")
    )
    weight = greatest(nanvl(col("given").cast("double"), lit(0.0)), lit(0.0))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_documents"))
        .join(max_weights, col("source").eqNullSafe(col("weighted")), "left")
        .select("source", "source_size", "n_documents", weight.alias("weight"))
    )
    word_cap = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    global_window = Window.partitionBy()
    ascending_window = Window.orderBy(try_divide("source_size", "weight"), "source")
    allocated_words = (
        F.sum(word_cap).over(ascending_window.rowsBetween(Window.unboundedPreceding, 0))
        - word_cap
    )
    descending_window = Window.orderBy(
        try_divide("source_size", "weight").desc(), desc("source")
    )
    remaining_weight = F.sum("weight").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    level = try_divide(
        F.sum("source_size").over(global_window) - allocated_words, remaining_weight
    )
    target = least(
        word_cap.cast("double"), col("weight") * F.max("level").over(global_window)
    )
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def find_golden_ratio_step(n_slots: int) -> int:
    """Return a low-discrepancy step near `n_slots / phi` that is coprime with `n_slots`.

    The discrepancy of the step's multiples grows with the continued fraction terms of
    `step / n_slots`, so the step with the smallest sum of terms is chosen.
    """

    def estimate_discrepancy(step: int) -> float:
        dividend, term_sum = n_slots, 0
        while step:
            term_sum += dividend // step
            dividend, step = step, dividend % step
        return term_sum if dividend == 1 else math.inf

    nearest_step = round(n_slots * _INVERSE_PHI)
    candidate_steps = range(max(nearest_step - 32, 1), nearest_step + 33)
    return min(
        candidate_steps,
        key=lambda step: (estimate_discrepancy(step), abs(step - nearest_step)),
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Return `slot`, `source_no` and `block` for every slot of the mixture.

    Points are integer multiples of `1 / n_slots`, so each source gets exactly its number of blocks.
    The range join from points to source intervals is binned so that it runs as an equi-join.
    """
    n_slots = sources.agg(F.sum("n_blocks")).first()[0] or 0
    bin_width = math.isqrt(n_slots) + 1
    point_expr = f"CAST(id AS decimal(19)) * {find_golden_ratio_step(n_slots)} % {max(n_slots, 1)}"
    slot_ids = sources.sparkSession.range(n_slots)
    points = slot_ids.selectExpr("id AS slot", f"bigint({point_expr}) AS point")
    intervals = sources.filter("n_blocks > 0").selectExpr(
        "source_no",
        "last_point - n_blocks + 1 AS first_point",
        "last_point",
    )
    bins_expr = f"explode(sequence(first_point div {bin_width}, last_point div {bin_width})) AS cell"
    slots = (
        points.selectExpr("*", f"point div {bin_width} AS cell")
        .join(intervals.selectExpr("*", bins_expr), "cell")
        .filter("point BETWEEN first_point AND last_point")
        .select("slot", "source_no")
    )
    ranked = with_running_total_by_slice(
        slots, ["source_no"], ["slot"], "1", "nth", f"slot div {bin_width}"
    )
    return ranked.selectExpr("slot", "source_no", "nth - 1 AS block")


def _streams(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Compute each document's `position`, its word offset in the source's shuffled stream.

    The running total over a source of n documents uses about sqrt(n) hash buckets, so no task sorts
    an entire source.
    """
    rows = sizes.join(
        sources.withColumnRenamed("source", "planned"), expr("source <=> planned")
    ).withColumn("draw", xxhash64(lit(seed), "key"))
    bucket_expr = "pmod(draw, ceil(sqrt(n_documents)))"
    running_totals = with_running_total_by_slice(
        rows, ["source_no"], ["draw", "key"], "size", "upto", bucket_expr
    )
    passthrough_cols = [
        "key",
        "source",
        "source_no",
        "size",
        "source_size",
        "target",
        "quota",
    ]
    return running_totals.selectExpr(*passthrough_cols, "upto - size AS position")


def _split_at_block_boundaries(streams: DataFrame, block_size: int) -> DataFrame:
    """Repeat documents per epoch up to their source's quota, and split them at block boundaries."""
    blocks_expr = f"sequence(opens div {block_size}, (closes - 1) div {block_size})"
    return (
        streams.filter("size > 0 AND position < quota")
        .selectExpr(
            "*", "explode(sequence(0, (quota - 1 - position) div source_size)) AS epoch"
        )
        .selectExpr("*", "epoch * source_size + position AS opens")
        .selectExpr("*", "least(opens + size, quota) AS closes")
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .selectExpr("*", f"greatest(opens, block * {block_size}) AS cut")
        .selectExpr(
            "key",
            "source",
            "source_no",
            "position",
            "block",
            "epoch",
            f"cut % {block_size} AS offset",
            "cut - opens AS start",
            f"least(closes, (block + 1) * {block_size}) - cut AS length",
        )
    )


@dataclass(frozen=True)
class Mixture:
    """A planned data mixture, exposed as a slot schedule, per-document usage or a corpus."""

    _streams: DataFrame
    _pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return the read order: the `slot` and `offset` of each document span in each epoch."""
        return self._pieces.selectExpr(
            "slot", "offset", "source", "key.id AS doc_id", "epoch", "start", "length"
        )

    def _usage(self) -> DataFrame:
        usage_totals = self._pieces.groupBy("source_no", "position", "key").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = self._streams.join(
            usage_totals, ["source_no", "position", "key"], "left"
        )
        return joined.fillna(0, ["taken"])

    def usage(self) -> DataFrame:
        """Return each input row's sampled word count across all epochs (`taken`) and `first_slot`."""
        return self._usage().selectExpr(
            "key.id AS doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )

    def corpus(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per epoch in which it is sampled.

        A document truncated by its source's quota is included in full if at least half is sampled.
        """
        epoch_counts = (
            self._usage()
            .groupBy("key")
            .agg(
                F.round(try_divide(F.sum("taken"), F.sum("size")))
                .cast("int")
                .alias("epochs")
            )
            .filter("epochs > 0")
        )
        # Never broadcast a table with one row per document. A hash join also avoids sorting texts.
        rows = nest_columns(docs, key=document_key()).join(
            stored(epoch_counts).hint("shuffle_hash"), "key"
        )
        return unnest_columns(rows.select("row", explode(sequence(lit(1), "epochs"))))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    max_epochs: int = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a weighted mixture of sources with the same total word count as the corpus.

    `sizes` comes from `compute_document_sizes`, and `weights` has `source` and `weight`. Each source
    contributes its target rounded to the nearest word, so its last block may be partial. No
    document is read more than `max_epochs` times.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and a
    source with multiple weights uses the maximum. A text with no words has size 0 and is never
    sampled. Duplicate rows count as separate documents, and ids may be null. Empty input produces
    an empty mixture.
    """
    source_window = Window.orderBy(asc_nulls_last("source"))
    sources = stored(
        compute_source_targets(sizes, weights, max_epochs)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_blocks", expr(f"(quota + {block_size - 1}) div {block_size}"))
        .withColumn("source_no", row_number().over(source_window))
        .withColumn("last_point", F.sum("n_blocks").over(source_window) - 1)
    )
    streams = stored(_streams(sizes, sources, seed))
    pieces = _split_at_block_boundaries(streams, block_size).join(
        _build_schedule(sources), ["source_no", "block"]
    )
    return Mixture(streams, pieces)
