"""K-means clustering with convergence checks and empty-cluster handling."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from wattloom.functions.sql import array_of, constant_literal, to_aliased_columns
from wattloom.session import checkpoint_to_shared_dir
from wattloom.sources.inputs import create_local_dataframe

# Clustering has converged once reassigning points would reduce the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 100
_MEANS_SCHEMA = "cluster_no int, n_members bigint, mean array<double>"

Centroids = list[list[float]]


class Clusters(NamedTuple):
    """Cluster assignments (`cluster_no`, `distance` to the centroid) and per-cluster summaries."""

    members: DataFrame
    means: DataFrame


def _squared_distances(point_col: str, centroids: Centroids) -> str:
    squared_diffs = (
        f"zip_with({point_col}, centre, (own, its) -> (own - its) * (own - its))"
    )
    centroids_expr = constant_literal(centroids, "array<array<double>>")
    return f"transform({centroids_expr}, centre -> aggregate({squared_diffs}, 0D, (sum, term) -> sum + term))"


def _assign_clusters(df: DataFrame, point_col: str, centroids: Centroids) -> DataFrame:
    return df.selectExpr(
        "*", f"{_squared_distances(point_col, centroids)} AS _gaps"
    ).selectExpr(
        *df.columns,
        "CAST(array_position(_gaps, array_min(_gaps)) AS int) - 1 AS cluster_no",
    )


def fit_clusters(df: DataFrame, point_col: str, n_clusters: int, seed: int) -> Clusters:
    """Cluster an array column into `n_clusters`, or fewer if it has fewer distinct values.

    MLlib does most of the work, but may stop early or leave a cluster empty when most points are
    identical. Its result is therefore checked and refined with Lloyd iterations where needed.
    """
    spark = df.sparkSession
    df = checkpoint_to_shared_dir(df)
    other_cols = [name for name in df.columns if name != point_col]
    if df.isEmpty():
        members_df = df.selectExpr(*other_cols, "0 AS cluster_no", "0D AS distance")
        return Clusters(members_df, create_local_dataframe(spark, [], _MEANS_SCHEMA))

    vectors_df = df.select(array_to_vector(df[point_col]).alias("features"))
    # The block solver can fail when it finds fewer distinct points than clusters.
    model = KMeans(k=n_clusters, seed=seed, solver="row").fit(vectors_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    agg_exprs = to_aliased_columns(
        n_members="count(*)",
        mean=array_of(f"avg({point_col}[{i}])" for i in range(len(centroids[0]))),
        lowest=f"min({point_col})",
        highest=f"max({point_col})",
    )
    for _ in range(_MAX_ITERATIONS):
        assigned_df = _assign_clusters(df, point_col, centroids)
        clusters = sorted(assigned_df.groupBy("cluster_no").agg(*agg_exprs).collect())
        had_empty_cluster = len(clusters) < len(centroids)
        centroids = [cluster.mean for cluster in clusters]
        splittable = [
            i for i, cluster in enumerate(clusters) if cluster.lowest != cluster.highest
        ]
        if len(clusters) < n_clusters and splittable:
            centroids[splittable[0]] = clusters[splittable[0]].lowest
            centroids.append(clusters[splittable[0]].highest)
        elif not had_empty_cluster:
            distances_df = assigned_df.selectExpr(
                "*", f"{_squared_distances(point_col, centroids)} AS _gaps"
            )
            cost, reassigned_cost = distances_df.selectExpr(
                "sum(_gaps[cluster_no])", "sum(array_min(_gaps))"
            ).first()
            if not splittable or cost - reassigned_cost <= CONVERGENCE_TOLERANCE * cost:
                distance_expr = "sqrt(_gaps[cluster_no]) AS distance"
                means_df = create_local_dataframe(
                    spark, (row.asDict() for row in clusters), _MEANS_SCHEMA
                )
                return Clusters(
                    distances_df.selectExpr(*other_cols, "cluster_no", distance_expr),
                    means_df,
                )
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")
