"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A step needs only each
node's minimum neighbour, which is aggregated map-side first and joined back, so the edges of a
high-degree node never end up in a single task. Bounded batches of edges are first contracted with
union-find, which leaves fewer edges and shorter paths for those steps.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wattloom.llm.frames import Scratch
from wattloom.session import ship_package

EDGES_PER_TASK = 200_000


def _find_local_components(highs: list[int], lows: list[int]) -> pa.RecordBatch:
    """Run union-find on a batch of edges, linking each node to its component's smallest node."""
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for edge in zip(highs, lows):
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    columns = list(parents), [find_root(node) for node in parents]
    return pa.record_batch(
        [pa.array(nodes, pa.int64()) for nodes in columns], ["high", "low"]
    )


def _contract_edges(links: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        highs, lows = [], []
        for batch in batches:
            highs += batch["high"].to_pylist()
            lows += batch["low"].to_pylist()
            while len(highs) >= edges_per_task:
                yield _find_local_components(
                    highs[:edges_per_task], lows[:edges_per_task]
                )
                del highs[:edges_per_task], lows[:edges_per_task]
        yield _find_local_components(highs, lows)

    ship_package(links.sparkSession.sparkContext)
    n_partitions = links.count() // edges_per_task + 1
    return links.coalesce(n_partitions).mapInArrow(
        contract_partition, "high long, low long"
    )


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    nodes_df = links.selectExpr("stack(2, high, 1, low, 0) AS (node, down)")
    degrees_df = nodes_df.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("links")
    )
    return degrees_df.filter("down > 0 AND links > 1").count() == 0


def _find_min_neighbours(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the minimum neighbour of each `high` node.

    The result is materialized because Spark cannot split skewed keys in a join that reads directly
    from an aggregate.
    """
    by_node = links.groupBy(col("high").alias("node"))
    return scratch.table(by_node.agg(F.min("low").alias("lowest")))


def _large_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = links.join(
        _find_min_neighbours(links, scratch), expr("low = node"), "left"
    )
    return scratch.table(
        joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()
    )


def _small_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = links.join(_find_min_neighbours(links, scratch), expr("high = node"))
    relinked_df = joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
    return scratch.table(relinked_df.distinct())


def connected_components(
    links: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one edge per node, pointing to the smallest node in its component.

    Edges go from `high` to a smaller `low`. The smallest node of a component has no row of its own.
    The result is stored in `scratch`.
    """
    links = scratch.table(
        _contract_edges(scratch.table(links.select("high", "low")), edges_per_task)
    )
    step, next_step = _small_star, _large_star
    while not _is_forest_of_stars(links):
        links, step, next_step = step(links, scratch), next_step, step
    return links
