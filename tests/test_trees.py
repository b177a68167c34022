"""Tests for histogram-based gradient boosting."""

import json
import pickle

import numpy as np
import pytest
from wattloom.models.settings import Hyperparams
from wattloom.plans.training import per_grid


def fit(features: np.ndarray, labels: np.ndarray, hyperparams: Hyperparams) -> dict:
    random_draws = np.random.default_rng(0).integers(-(2**63), 2**63, len(labels))
    return json.loads(
        json.dumps(
            per_grid.fit_grid(features, labels, random_draws, hyperparams, seed=1)
        )
    )


@pytest.fixture
def rows():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 8, (600, 4)).astype(float)
    return features, features[:, 0] * features[:, 1] - 5 * (
        features[:, 2] > 3
    ) + rng.normal(size=600)


def test_model_depends_on_subsampling_but_not_block_size(rows, monkeypatch):
    hyperparams = Hyperparams(12, 4, 0.1, subsample=0.7, colsample_bytree=0.7)
    baseline = fit(*rows, hyperparams)
    monkeypatch.setattr(per_grid, "MAX_BLOCK_ROWS", 77)
    assert (
        fit(*rows, hyperparams)
        == baseline
        != fit(*rows, Hyperparams(12, 4, 0.1, colsample_bytree=0.7))
    )
