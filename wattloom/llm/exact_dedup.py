"""Exact deduplication by a tree merge of sorted digest runs, using only the DataFrame API.

Each input partition yields one run of digests. In every round, runs whose ids differ only in their
lowest bits are shuffled together and merged, as in a binomial reduction tree, until a single run
remains. A run is split by digest prefix into buckets (lanes) that merge independently, so rounds
near the root are as parallel as the first. Texts are read once and never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    sha2,
    shiftright,
    spark_partition_id,
    substring,
    xxhash64,
)

from wattloom.llm.frames import collapse_whitespace, stored, text_or_empty

_LANE_DIGITS = 5
# Guard against digest collisions: the length and a second, independent hash must also match.
_DEDUP_KEYS = ["text_sha256", "n_bytes", "witness"]


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def _merge_round(runs_df: DataFrame, bits: int) -> DataFrame:
    """Merge each group of `2 ** bits` adjacent runs in digest order, keeping one row per text.

    Each run is already deduplicated, so a window holds at most `2 ** bits` rows regardless of how
    many duplicates exist.
    """
    bucketed_df = runs_df.withColumns(
        {
            "run": shiftright("run", bits),
            "lane": substring("text_sha256", 1, _LANE_DIGITS),
        }
    )
    merge_keys = ["run", "lane", *_DEDUP_KEYS]
    keep_id_asc = asc_nulls_last("keep_id")
    window = Window.partitionBy(*merge_keys).orderBy(keep_id_asc)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed_df.repartition("run", "lane")
        .sortWithinPartitions(*merge_keys, keep_id_asc)
        .withColumns(
            {
                "place": row_number().over(window),
                "group_size": F.sum("group_size").over(full_window),
            }
        )
        .filter("place = 1")
        .select(*runs_df.columns)
    )


def find_exact_duplicates(
    docs_df: DataFrame,
    bits_per_round: int = 2,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts are duplicates if they are identical after collapsing whitespace. The smallest `doc_id` in
    each duplicate group is kept. Each round merges `2 ** bits_per_round` runs into one.

    Null text is treated as empty, and empty texts are duplicates of each other. Repeated rows all
    count towards `group_size` and get the same result. A row with a null id is kept only if none of
    its duplicates has an id. Other columns are ignored, and empty input returns no rows.
    """
    if bits_per_round < 1:
        raise ValueError("a round must merge at least two runs")
    normalized_df = docs_df.select(
        "doc_id", collapse_whitespace(text_or_empty()).alias("text")
    )
    digests_df = stored(
        normalized_df.select(
            "doc_id",
            digest(col("text")).alias("text_sha256"),
            octet_length("text").alias("n_bytes"),
            xxhash64("text").alias("witness"),
            spark_partition_id().alias("run"),
        )
    )
    runs_df = digests_df.groupBy("run", *_DEDUP_KEYS).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    max_run_id = digests_df.agg(F.max("run")).first()[0] or 0
    for _ in range(0, max_run_id.bit_length(), bits_per_round):
        runs_df = _merge_round(runs_df, bits_per_round)

    keep_id = coalesce("keep_id", "doc_id")
    return digests_df.join(
        runs_df.filter("group_size > 1"), _DEDUP_KEYS, "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )
