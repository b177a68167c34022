"""Cluster companies' daily load profiles by shape."""

from pyspark.sql import DataFrame

from wattloom import datasets
from wattloom.functions.hours import array_sum, hour_values
from wattloom.models.clustering import Clusters, fit_clusters
from wattloom.operators.versions import current_readings
from wattloom.schema import ENTITY_DAY_KEY


def cluster_load_shapes(
    hourly: DataFrame, n_clusters: int = 4, seed: int = 42
) -> Clusters:
    """Cluster complete days of company demand, normalised by daily total to be scale-invariant."""
    profiles = (
        current_readings(hourly, [datasets.COMPANY_DEMAND], hours=hour_values())
        .selectExpr(*ENTITY_DAY_KEY, "hours", f"{array_sum('hours')} AS day_total")
        .filter("forall(hours, hour -> hour >= 0) AND day_total > 0")
        .selectExpr(
            "* EXCEPT (hours)", "transform(hours, hour -> hour / day_total) AS profile"
        )
    )
    return fit_clusters(profiles, "profile", n_clusters, seed)
