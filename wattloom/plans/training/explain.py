"""Decision-path feature attribution for boosted tree predictions.

A node's value is its tree's mean output over the training rows that reach it. Each split attributes
the change in value from parent to child to its feature. All rows in a leaf share a decision path,
so contributions are precomputed once per leaf, then looked up and summed for each row.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from wattloom.functions.sql import constant_literal
from wattloom.models.boosting import ESTIMATE_COL


def _with_leaf_indices(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the prediction and `leaves`, the row's leaf index in each tree, numbered left to right."""
    scored_df = model.transform(df, {model.stages[-1].leafCol: "leaves"})
    leaves_col = vector_to_array("leaves").cast("array<int>").alias("leaves")
    return scored_df.select(*df.columns, ESTIMATE_COL, leaves_col)


def _compute_leaf_contributions(
    node, leaf_counts: Iterator[int], n_features: int
) -> tuple[int, float, np.ndarray]:
    """Return an MLlib node's row count, value, and feature contributions for each leaf below it."""
    if node.getClass().getSimpleName() == "LeafNode":
        return next(leaf_counts), node.prediction(), np.zeros((1, n_features))
    children = [
        _compute_leaf_contributions(c, leaf_counts, n_features)
        for c in (node.leftChild(), node.rightChild())
    ]
    row_counts, child_values, contributions = zip(*children)
    node_value = np.average(
        child_values, weights=row_counts if sum(row_counts) else None
    )
    feature_index = node.split().featureIndex()
    for _, child_value, child_contributions in children:
        child_contributions[:, feature_index] += child_value - node_value
    return sum(row_counts), node_value, np.concatenate(contributions)


def explain_estimates(
    model: PipelineModel, train_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Add `estimate`, `base` and `contributions` columns to `df` using a model from `boosting.fit`.

    `base` is the mean prediction over `train_df`. `contributions` holds one value per feature, in
    the model's feature order. Together they sum to `estimate`.
    """
    ensemble = model.stages[-1]
    leaves_df = _with_leaf_indices(model, train_df).selectExpr(
        "posexplode(leaves) AS (tree, leaf)"
    )
    leaf_counts = {
        (tree, leaf): n
        for tree, leaf, n in leaves_df.groupBy("tree", "leaf").count().collect()
    }

    base_value, leaf_contributions = 0.0, []
    for tree_index, (tree, weight) in enumerate(
        zip(ensemble.trees, ensemble.treeWeights)
    ):
        tree_leaf_counts = (leaf_counts.get((tree_index, leaf), 0) for leaf in count())
        _, root_value, contributions = _compute_leaf_contributions(
            tree._java_obj.rootNode(), tree_leaf_counts, ensemble.numFeatures
        )
        base_value += weight * float(root_value)
        leaf_contributions.append((weight * contributions).tolist())

    lookup_sql = constant_literal(leaf_contributions, "array<array<array<double>>>")
    contributions_sql = f"""aggregate(
        transform(leaves, (leaf, tree) -> {lookup_sql}[tree][leaf]),
        array_repeat(0D, {ensemble.numFeatures}),
        (total, more) -> zip_with(total, more, (a, b) -> a + b))"""
    return _with_leaf_indices(model, df).selectExpr(
        "* EXCEPT (leaves)",
        f"{base_value!r}D AS base",
        f"{contributions_sql} AS contributions",
    )
