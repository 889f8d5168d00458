"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step aggregates a minimum per node and joins it back to the edges. The minima are materialized
first, so high-degree nodes are partially aggregated per task and AQE can split the skewed join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from vaxtally.workspace import materialize, materialize_and_observe


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node in its ``component``.

    The smallest node of each component has no row of its own. The result is also an edge list.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    while True:
        edges = materialize(edges.where(col("high") != col("low")).distinct(), "edges")
        min_neighbours, converged = _smallest_neighbours(edges)
        if converged:
            return edges.toDF("node", "component")

        # Large-star links each node's larger neighbours to the minimum of its neighbourhood.
        # Small-star then does the same for its smaller neighbours.
        large_star = edges.join(min_neighbours, col("low") == col("node")).select(
            "high", least("low", "smallest").alias("low")
        )
        minima = materialize(
            large_star.groupBy("high").agg(F.min("low").alias("lowest")), "lowest"
        )
        leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = large_star.join(minima, "high").select(
            leaf.alias("high"), col("lowest").alias("low")
        )


def _smallest_neighbours(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's smallest neighbour and degree, and whether the graph has converged.

    The graph has converged when every node with a smaller neighbour has no other neighbour.
    """
    symmetric_edges = edges.toDF("node", "other").unionByName(
        edges.toDF("other", "node")
    )
    nodes = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("smallest"), count("*").alias("degree")
    )
    is_internal = (col("smallest") < col("node")) & (col("degree") > 1)
    materialized, n_internal = materialize_and_observe(
        nodes, count_if(is_internal), "nodes"
    )
    return materialized, n_internal == 0
