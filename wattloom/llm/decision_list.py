"""Ordered lists of threshold rules, learned by sequential covering.

As in incremental reduced-error pruning (Cohen, "Fast Effective Rule Induction", 1995), each rule is
grown on two thirds of the uncovered examples and pruned on the remaining third.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A threshold condition on a single statistic."""

    statistic: str
    above: bool
    value: float

    def holds(self, columns: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns, keyed by name."""
        column = columns[self.statistic]
        return column > self.value if self.above else column <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    tests: tuple[Threshold, ...]

    def holds(self, columns: Mapping):
        """Evaluate the rule on NumPy arrays or Spark columns, keyed by name."""
        return reduce(and_, (condition.holds(columns) for condition in self.tests))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.tests))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, columns: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(columns), str(rule))
        return case_expr


def _find_best_threshold(
    examples: Examples, target: np.ndarray, mask: np.ndarray
) -> Threshold | None:
    """Find the threshold with the highest FOIL gain, breaking ties by the widest margin."""
    n_rows, n_pos = mask.sum(), target[mask].sum()
    best, best_score = None, (1e-9, 0.0)
    for name, column in examples.items():
        order = np.argsort(column[mask], kind="stable")
        values = column[mask][order]
        splits = np.flatnonzero(np.diff(values))
        if not len(splits):
            continue
        pos_below = np.cumsum(target[mask][order])[splits]
        sides = {
            False: (pos_below, splits + 1),
            True: (n_pos - pos_below, n_rows - splits - 1),
        }
        for above, (true_pos, n_covered) in sides.items():
            gains = true_pos * np.log2(
                np.maximum(true_pos, 1) / n_covered * n_rows / n_pos
            )
            low, high = values[splits[gains.argmax()] :][:2]
            score = (gains.max(), (high - low) / values.std())
            if score > best_score:
                best = Threshold(name, above, float(low + high) / 2)
                best_score = score
    return best


def _grow_rule(
    examples: Examples, target: np.ndarray, mask: np.ndarray, max_conditions: int
) -> Rule:
    conditions = []
    while len(conditions) < max_conditions and 0 < target[mask].sum() < mask.sum():
        condition = _find_best_threshold(examples, target, mask)
        if condition is None:
            break
        conditions.append(condition)
        mask = mask & condition.holds(examples)
    return Rule(tuple(conditions))


def _prune_rule(
    rule: Rule, examples: Examples, target: np.ndarray, mask: np.ndarray
) -> Rule:
    """Drop trailing conditions to maximize true minus false positives on the pruning set."""

    def score_rule(candidate: Rule) -> int:
        covered_labels = target[mask & candidate.holds(examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    best = max(
        (Rule(rule.tests[: n + 1]) for n in range(len(rule.tests))), key=score_rule
    )
    return best if score_rule(best) > 0 else rule


def learn_decision_list(
    examples: Examples,
    target: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.75,
    min_positives: int = 2,
) -> DecisionList:
    """Learn rules that cover the positive examples, those whose `target` is true.

    Learning stops at the first rule that covers fewer than `min_positives` of them, or whose
    precision is below `min_precision` on either all remaining examples or the pruning set alone.
    """
    rules, uncovered = [], np.ones(len(target), bool)
    while len(rules) < max_rules:
        prune_mask = np.zeros(len(target), bool)
        for class_mask in (target, ~target):
            prune_mask[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        grown_rule = _grow_rule(
            examples, target, uncovered & ~prune_mask, max_conditions
        )
        if not grown_rule.tests:
            break
        rule = _prune_rule(grown_rule, examples, target, prune_mask)
        covered = uncovered & rule.holds(examples)
        labels = target[covered], target[covered & prune_mask]
        if labels[0].sum() < min_positives or any(
            y.sum() < min_precision * len(y) for y in labels
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))
