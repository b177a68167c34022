"""Hyperparameters and problem specifications for gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from wattloom.schema import FEATURES, GRID_DAY_KEY, PRICE

HYPERPARAMS_SCHEMA = (
    "n_estimators int, max_depth int, learning_rate double, subsample double, "
    "colsample_bytree double"
)


@dataclass(frozen=True, order=True)
class Hyperparams:
    """Hyperparameters for gradient-boosted trees with squared-error loss.

    `subsample` and `colsample_bytree` are the row and feature sampling fractions. Split
    candidates for a feature are the edges of up to `max_bins` quantile bins.
    """

    n_estimators: int
    max_depth: int
    learning_rate: float
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    max_bins: int = 32

    def __post_init__(self):
        rates = (self.learning_rate, self.subsample, self.colsample_bytree)
        if min(self.n_estimators, self.max_depth) < 1 or not all(
            0 < rate <= 1 for rate in rates
        ):
            raise ValueError(
                f"counts must be positive and shares lie in (0, 1]: {self}"
            )
        if not 2 <= self.max_bins <= 256:
            raise ValueError(f"a feature has 2 to 256 bins, not {self.max_bins}")


@dataclass(frozen=True)
class ProblemSpec:
    """The label, features, key columns and split configuration of a regression problem."""

    label: str = PRICE
    features: tuple[str, ...] = FEATURES
    keys: tuple[str, ...] = GRID_DAY_KEY
    test_share: float = 0.3
    n_folds: int = 5
    seed: int = 42

    def __post_init__(self):
        if self.label in self.features:
            raise ValueError(f"the label {self.label} cannot also be a feature")


def build_param_grid(**param_values: Sequence[float]) -> tuple[Hyperparams, ...]:
    """Return every combination of the given `Hyperparams` field values."""
    return tuple(
        Hyperparams(**dict(zip(param_values, values)))
        for values in product(*param_values.values())
    )


SPOT_PRICE_PROBLEM = ProblemSpec()

# The 576 hyperparameter combinations evaluated by a full grid search.
FULL_GRID = build_param_grid(
    n_estimators=(100, 200, 300),
    max_depth=(3, 4, 5, 6),
    learning_rate=(0.01, 0.05, 0.1),
    subsample=(0.7, 0.8, 0.9, 1.0),
    colsample_bytree=(0.7, 0.8, 0.9, 1.0),
)

# MLlib makes one pass over the data for each level of each tree, so routine jobs use a few deep
# trees with a high learning rate.
QUICK_HYPERPARAMS = Hyperparams(n_estimators=8, max_depth=5, learning_rate=0.5)
QUICK_GRID = build_param_grid(n_estimators=(4, 8), max_depth=(5,), learning_rate=(0.5,))
