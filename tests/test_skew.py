"""Tests that joins stay eligible for AQE skew handling. The thresholds simulate a large cluster."""

import pytest

from wattloom import datasets
from wattloom.operators.align import outer_join
from wattloom.plans.market.prices import compute_spot_values
from wattloom.plans.monitoring import accuracy, inputs
from wattloom.schema import FEATURES, HOURS, MEASURES, PREDICTION

N_ROWS = 30_000
SKEWED_GRID_EXPR = "if(id % 3 = 0, 0, id) AS grid_id"
# Same date on every row. Unlike a stored column, a literal would be constant-folded out of the joins.
MARKET_DATE_EXPR = f"date_add(DATE'2024-01-01', int(id div {N_ROWS})) AS market_date"


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        session.conf.set(key, value)
    return session


def rows(session, *column_exprs: str, noisy=()):
    noise_exprs = (f"double(xxhash64(id, '{name}')) AS {name}" for name in noisy)
    return session.range(N_ROWS, numPartitions=8).selectExpr(
        *column_exprs, *noise_exprs
    )


def count_skew_joins(df) -> int:
    df.toArrow()
    final_plan = (
        df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    return final_plan.count("Join(skew=true)")


def test_outer_join_uses_skew_joins_for_matched_and_unmatched_rows(cluster):
    skewed_df = rows(cluster, SKEWED_GRID_EXPR, noisy=["a"])
    uniform_df = rows(cluster, "id AS grid_id", noisy=["b"])
    assert count_skew_joins(outer_join(skewed_df, uniform_df, ["grid_id"])) == 2


@pytest.mark.parametrize(
    "report",
    [
        accuracy.overall_error,
        accuracy.rolling_error,
        accuracy.worst_days,
        inputs.serving_skew,
    ],
)
def test_day_with_many_predictions_uses_skew_join(cluster, report):
    log_df = rows(
        cluster, SKEWED_GRID_EXPR, MARKET_DATE_EXPR, noisy=[*FEATURES, PREDICTION]
    ).selectExpr(
        "* EXCEPT (market_date)",
        "CAST(market_date AS timestamp_ntz) AS prediction_date",
    )
    archive_df = rows(cluster, "id AS grid_id", MARKET_DATE_EXPR, noisy=MEASURES)
    assert count_skew_joins(report(log_df, archive_df)) == 1


def test_grid_with_many_plants_uses_skew_join(cluster):
    dataset_expr = f"if(id % 2 = 1 OR id = 0, '{datasets.SPOT_PRICE}', '{datasets.PLANT_GENERATION}')"
    readings_df = rows(
        cluster,
        "id AS reading_id",
        SKEWED_GRID_EXPR,
        f"{dataset_expr} AS dataset",
        "if(id % 2 = 1 OR id = 0, 'Sistema', string(id)) AS entity_code",
        MARKET_DATE_EXPR,
        "TIMESTAMP_NTZ'2024-01-02' AS fetched_at",
        noisy=HOURS,
    )
    assert count_skew_joins(compute_spot_values(readings_df)) == 1
