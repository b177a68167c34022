"""Pack documents into training sequences using online sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Each
context window is a bin. Open bins are kept evenly distributed across fill levels, so most documents
fill one exactly. The corpus is hash-partitioned into shards of bounded size that are packed
independently.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from wattloom.llm.frames import nest_columns, stored, unnest_columns
from wattloom.llm.tasks import map_shards, map_texts
from wattloom.llm.tokens import default_tokenizer_path, encoder_for
from wattloom.llm.words import to_utf8_bytes
from wattloom.operators.running import has_large_group, with_running_total_by_slice

WINDOW = 2048
SHARD_PIECES = 20_000
_MAX_COLOCATED_COPIES = 64
_TOKENIZE_BATCH_BYTES = 6 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the tokens into full windows and a remainder.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids`, with `ids` encoded as little-endian
    uint32. A null or empty text produces only `eos_id`. Duplicate rows each produce their own
    pieces, document ids may be null, and other columns are ignored. Empty input produces an empty
    result.
    """
    path = tokenizer_path or default_tokenizer_path()

    def tokenize(batch: pa.RecordBatch) -> dict:
        row_indices = []
        pieces = {"start": [], "length": [], "doc_tokens": [], "ids": []}
        for row_idx, token_ids in enumerate(
            encoder_for(path).encode(to_utf8_bytes(batch["text"]))
        ):
            token_bytes = token_ids.astype("<u4").tobytes() + eos_id.to_bytes(
                4, "little"
            )
            n_tokens = len(token_ids) + 1
            for start in range(0, n_tokens, window):
                row_indices.append(row_idx)
                pieces["start"].append(start)
                pieces["length"].append(min(window, n_tokens - start))
                pieces["doc_tokens"].append(n_tokens)
                pieces["ids"].append(token_bytes[4 * start : 4 * (start + window)])
        return {
            "doc_id": batch["doc_id"].take(pa.array(row_indices, pa.int64())),
            **pieces,
        }

    output_schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    return map_texts(texts, tokenize, output_schema, _TOKENIZE_BATCH_BYTES)


def place_by_sum_of_squares(
    lengths: Iterable[int], window: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset of each piece in input order.

    `counts[level]` is the number of open bins at that fill level. Moving a bin from level a to
    level b changes the sum of squared counts by `(1 - 2 counts[a]) + (1 + 2 counts[b])`, where
    empty and full bins contribute no term. Ties are broken in favor of the fuller bin.
    """
    counts = np.zeros(window + 1, np.int64)
    removal_costs = np.full(window + 1, np.inf)
    insertion_costs = np.ones(window + 1)
    removal_costs[0] = insertion_costs[window] = 0
    bins_by_level, n_bins = defaultdict(list), 0

    def update_level(level: int, delta: int) -> None:
        counts[level] += delta
        removal_costs[level] = 1 - 2 * counts[level] if counts[level] else np.inf
        insertion_costs[level] = 1 + 2 * counts[level]

    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {window}"
            )
        placement_costs = (
            removal_costs[: window - length + 1] + insertion_costs[length:]
        )
        level = window - length - int(placement_costs[::-1].argmin())
        if level:
            bin_id = bins_by_level[level].pop()
            update_level(level, -1)
        else:
            bin_id, n_bins = n_bins, n_bins + 1
        if level + length < window:
            bins_by_level[level + length].append(bin_id)
            update_level(level + length, 1)
        yield bin_id, level


def _place_in_two_passes(lengths: np.ndarray, window: int) -> np.ndarray:
    """Pack pieces in order, then repack those in open bins, longest first, if that saves bins."""
    placements = np.array(list(place_by_sum_of_squares(lengths.tolist(), window)))
    is_open = np.bincount(placements[:, 0], lengths) < window
    repack_indices = np.flatnonzero(is_open[placements[:, 0]])
    repack_indices = repack_indices[np.argsort(-lengths[repack_indices], kind="stable")]
    repacked = list(place_by_sum_of_squares(lengths[repack_indices].tolist(), window))
    if len({bin_id for bin_id, _ in repacked}) < is_open.sum():
        placements[repack_indices] = np.array(repacked) + (len(is_open), 0)
    return placements


def _with_shuffle_hash(pieces: DataFrame, seed: int) -> DataFrame:
    """Materialize the pieces with a row hash, salting heavily duplicated rows to avoid skew."""
    rows = nest_columns(pieces, length=col("length"), part=spark_partition_id())
    rows = stored(rows.withColumn("draw", xxhash64(lit(seed), "row")))
    if not has_large_group(rows, ["draw"], _MAX_COLOCATED_COPIES):
        return rows
    numbered_rows = with_running_total_by_slice(
        rows, ["draw"], ["part"], "1", "nth", "part"
    )
    salted_hash = expr(f"if(nth > {_MAX_COLOCATED_COPIES}, xxhash64(draw, nth), draw)")
    return numbered_rows.withColumn("draw", salted_hash)


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    shard_pieces: int = SHARD_PIECES,
    seed: int = 0,
) -> DataFrame:
    """Pack rows into sequences by `length`, adding or overwriting `sequence_id` and `offset`.

    Each task packs about `shard_pieces` pieces at a time, regardless of document length or
    duplicate rows; larger shards reduce padding. A hash of the whole row determines each piece's
    shard and order, so the result is deterministic across partitionings and task retries. Sequence
    ids are unique but not consecutive. Duplicate rows are each placed separately. Empty input
    produces an empty result.
    """
    hashed_pieces = _with_shuffle_hash(pieces, seed).select("row", "length", "draw")
    n_shards = hashed_pieces.count() // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        placements = _place_in_two_passes(shard["length"].to_numpy(), window)
        sequence_ids = placements[:, 0] * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_ids,
                "offset": placements[:, 1],
            }
        )

    output_schema = hashed_pieces.selectExpr(
        "row", "0L AS sequence_id", "0L AS offset"
    ).schema
    packed_pieces = map_shards(hashed_pieces, n_shards, pack_shard, output_schema)
    return unnest_columns(
        packed_pieces,
        sequence_id=packed_pieces["sequence_id"],
        offset=packed_pieces["offset"],
    )


def assemble_sequences(
    packed_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into padded `ids`, with `n_tokens`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
