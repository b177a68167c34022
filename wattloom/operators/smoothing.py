"""Simple exponential smoothing of long time series, parallelised within each series.

The recurrence is linear in its initial level. Each block of days is therefore smoothed from its own
first value, and summarised by how its final level and squared error depend on the initial level.
Combining these small summaries in order gives the true initial level of every block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import array_of, to_aliased_columns

BLOCK_DAYS = 128

# `decay` is the weight of the initial level in the current level. Shifting the initial level by s
# changes the block's squared error to: sse - 2 * s * slope + s^2 * curvature.
_BLOCK_SUMMARY_EXPR = """aggregate(
    days.value,
    struct(days[0].value AS level, 1D AS decay, 0D AS sse, 0D AS slope, 0D AS curvature),
    (state, value) -> struct(
        state.level + alpha * (value - state.level) AS level,
        state.decay * (1 - alpha) AS decay,
        state.sse + (value - state.level) * (value - state.level) AS sse,
        state.slope + (value - state.level) * state.decay AS slope,
        state.curvature + state.decay * state.decay AS curvature))"""

_LEVEL_SHIFT_EXPR = "(chain.level - block.opening)"
_CHAIN_BLOCKS_EXPR = f"""aggregate(
    blocks,
    struct(blocks[0].opening AS level, 0D AS sse, CAST(array() AS array<double>) AS starts),
    (chain, block) -> struct(
        block.own.level + {_LEVEL_SHIFT_EXPR} * block.own.decay AS level,
        chain.sse + block.own.sse
            + {_LEVEL_SHIFT_EXPR} * ({_LEVEL_SHIFT_EXPR} * block.own.curvature - 2 * block.own.slope) AS sse,
        array_append(chain.starts, chain.level) AS starts))"""

_LEVELS_EXPR = """aggregate(days.value, array(start), (levels, value) -> array_append(
    levels, element_at(levels, -1) + alpha * (value - element_at(levels, -1))))"""


def apply_exponential_smoothing(
    df: DataFrame, key: str, date_col: str, value_col: str, alphas: Sequence[float]
) -> DataFrame:
    """Smooth each series with the alpha that minimises squared forecast error (smallest on ties).

    Dates must be unique per key and values must not be null. Returns the three input columns,
    `alpha`, `forecast` (the previous level, null on the first day) and `smoothed_level`.
    """
    blocks = df.groupBy(
        key,
        *to_aliased_columns(block_no=f"floor(unix_date({date_col}) / {BLOCK_DAYS})"),
    ).agg(
        *to_aliased_columns(
            days=f"sort_array(collect_list(struct({date_col} AS day, {value_col} AS value)))"
        )
    )
    initial_levels = (
        blocks.selectExpr(
            "*", f"explode({array_of(f'{alpha}D' for alpha in alphas)}) AS alpha"
        )
        .selectExpr(
            key,
            "alpha",
            "block_no",
            "days[0].value AS opening",
            f"{_BLOCK_SUMMARY_EXPR} AS own",
        )
        .groupBy(key, "alpha")
        .agg(
            *to_aliased_columns(
                blocks="sort_array(collect_list(struct(block_no, opening, own)))"
            )
        )
        .selectExpr(
            key,
            "alpha",
            "blocks.block_no AS block_nos",
            f"{_CHAIN_BLOCKS_EXPR} AS chain",
        )
        .groupBy(key)
        .agg(
            *to_aliased_columns(
                best="min_by(struct(alpha, block_nos, chain), struct(chain.sse, alpha))"
            )
        )
        .selectExpr(key, "best", "posexplode(best.block_nos) AS (place, block_no)")
        .selectExpr(
            key, "block_no", "place", "best.alpha", "best.chain.starts[place] AS start"
        )
    )
    return (
        blocks.join(initial_levels, [key, "block_no"])
        .selectExpr(key, "alpha", "place", "days", f"{_LEVELS_EXPR} AS levels")
        .selectExpr(
            key, "alpha", "place", "levels", "posexplode(days) AS (step, entry)"
        )
        .selectExpr(
            key,
            f"entry.day AS {date_col}",
            f"entry.value AS {value_col}",
            "alpha",
            "CASE WHEN place > 0 OR step > 0 THEN levels[step] END AS forecast",
            "levels[step + 1] AS smoothed_level",
        )
    )
