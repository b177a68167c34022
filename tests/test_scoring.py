"""Tests for scoring requests and replay batches. The malformed requests are synthetic."""

import json

import pytest

from tests.support import table, to_sorted_tuples
from wattloom.models.settings import Hyperparams
from wattloom.operators.columns import nan_to_null
from wattloom.plans.features.queries import build_daily_features
from wattloom.plans.monitoring.accuracy import overall_error
from wattloom.plans.scoring import queries
from wattloom.sources.inputs import read_table

SMALL_HYPERPARAMS = Hyperparams(2, 4, 0.5)


def test_prediction_log_round_trips_through_database(spark, rough_dir):
    expected_df = nan_to_null(read_table(spark, rough_dir, "prediction_log"))
    stored_df = queries.append_predictions_to_database(spark, rough_dir)
    assert stored_df.dtypes == expected_df.dtypes and to_sorted_tuples(
        stored_df
    ) == to_sorted_tuples(expected_df)
