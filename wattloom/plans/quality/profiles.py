"""Data quality profiles of the raw datasets."""

from pyspark.sql import DataFrame

from wattloom.functions.hours import hour_count, hour_values
from wattloom.functions.sql import array_of, to_aliased_columns
from wattloom.functions.values import format_iso_date, start_of_month, present
from wattloom.operators.versions import current_readings
from wattloom.schema import (
    ENTITY_DAY_KEY,
    HOURS,
    HOURS_PER_DAY,
    READING_KEY,
    READING_VERSION,
)

# The KLL sketch is exact up to this many values; above that, the rank error is about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
# HyperLogLog with 2^14 registers has a standard error below 1%.
SKETCH_BITS = 14


def compute_quality_profile(hourly_df: DataFrame) -> DataFrame:
    """Count duplicates and superseded versions, and profile current values, per grid and dataset."""
    values_sql = ", ".join(map(present, HOURS))
    metric_exprs = {
        "n_hours": hour_count(),
        "n_negative": " + ".join(f"if({hour} < 0, 1, 0)" for hour in HOURS),
        "lowest": f"least({values_sql})",
        "highest": f"greatest({values_sql})",
    }
    version_sql = ", ".join(READING_VERSION)
    reading_stats_df = (
        hourly_df.select(
            *READING_KEY, *READING_VERSION, *to_aliased_columns(**metric_exprs)
        )
        .groupBy(*READING_KEY, *READING_VERSION)
        .agg(
            *to_aliased_columns(
                n_copies="count(*)", **{name: f"max({name})" for name in metric_exprs}
            )
        )
        .groupBy(*READING_KEY)
        .agg(
            *to_aliased_columns(
                n_rows="sum(n_copies)",
                n_versions="count(*)",
                figures=f"max_by(struct({', '.join(metric_exprs)}), struct({version_sql}))",
            )
        )
    )
    return reading_stats_df.groupBy("grid_id", "dataset").agg(
        *to_aliased_columns(
            n_rows="sum(n_rows)",
            n_repeats="sum(n_rows - n_versions)",
            n_current="count(*)",
            n_superseded="sum(n_versions - 1)",
            n_entities="count(DISTINCT entity_code)",
            n_days="count(DISTINCT market_date)",
            n_empty="count_if(figures.n_hours = 0)",
            n_partial=f"count_if(figures.n_hours BETWEEN 1 AND {HOURS_PER_DAY - 1})",
            n_negative="sum(figures.n_negative)",
            min_value="min(figures.lowest)",
            max_value="max(figures.highest)",
        )
    )


def estimate_hourly_quantiles(hourly_df: DataFrame) -> DataFrame:
    """Estimate the quantiles of every dataset at each hour of the day.

    All 24 sketches of a dataset are computed in one group. This keeps the group count low enough
    for Spark to aggregate in memory; grouping by hour would fall back to sort-based aggregation.
    """
    percentiles = (1, 50, 95, 99)
    probabilities_sql = array_of(f"{percentile / 100}D" for percentile in percentiles)

    def build_sketch_expr(value: str) -> str:
        return f"""struct(
            count({value}) AS n_values, min({value}) AS min_value, max({value}) AS max_value,
            kll_sketch_agg_double({value}, {QUANTILE_SKETCH_SIZE}) AS ranks)"""

    return (
        current_readings(hourly_df, hours=hour_values())
        .groupBy("dataset")
        .agg(
            *to_aliased_columns(
                sketches=array_of(
                    build_sketch_expr(f"hours[{i}]") for i in range(HOURS_PER_DAY)
                )
            )
        )
        .selectExpr("dataset", "posexplode(sketches) AS (offset, sketch)")
        .filter("sketch.n_values > 0")
        .selectExpr(
            "*",
            f"kll_sketch_get_quantile_double(sketch.ranks, {probabilities_sql}) AS quantiles",
        )
        .selectExpr(
            "dataset",
            "offset + 1 AS hour_no",
            "sketch.n_values",
            "sketch.min_value",
            "sketch.max_value",
            *(
                f"quantiles[{i}] AS p{percentile:02}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_distinct_coverage(hourly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Estimate each dataset's distinct entities and entity days, by month and for 'all'.

    The overall estimate comes from merging the monthly sketches, so the readings are scanned once.
    """

    def build_sketch_expr(*columns: str) -> str:
        return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {SKETCH_BITS})"

    return (
        hourly_df.select(*READING_KEY)
        .union(daily_df.select(*READING_KEY))
        .groupBy("dataset", *to_aliased_columns(month=start_of_month("market_date")))
        .agg(
            *to_aliased_columns(
                n_rows="count(*)",
                entities=build_sketch_expr("grid_id", "entity_code"),
                entity_days=build_sketch_expr(*ENTITY_DAY_KEY),
            )
        )
        .selectExpr(
            "*",
            f"explode(array(left({format_iso_date('month')}, 7), 'all')) AS period_label",
        )
        .groupBy("dataset", "period_label")
        .agg(
            *to_aliased_columns(
                n_rows="sum(n_rows)",
                approx_entities="hll_sketch_estimate(hll_union_agg(entities))",
                approx_entity_days="hll_sketch_estimate(hll_union_agg(entity_days))",
            )
        )
    )
