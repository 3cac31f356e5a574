"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014). Both steps need only
each node's minimum neighbour, which supports partial aggregation, so the adjacency list of a
high-degree node is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.joins import lookup_join
from paylake.sources import scratch


def find_connected_components(
    edges: DataFrame, spill: scratch.Spill = scratch.spill
) -> DataFrame:
    """Return ``(node, component)`` rows, using each component's minimum node as its ID.

    ``edges`` must have two non-null node columns. Each component's minimum node has no output row.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = edges.where("high <> low")
    while True:
        edges = spill(_small_star(_large_star(edges)))
        if not edges.where("moved").count():
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return lookup_join(
        edges, _find_min_neighbours(edges).toDF("low", "smallest"), "low"
    ).select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_reconnected = F.col("low") != F.col("smallest")
    return (
        lookup_join(edges, _find_min_neighbours(edges), "high", "inner")
        .groupBy(
            F.when(is_reconnected, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("smallest").alias("low"),
        )
        .agg(F.max(F.col("moved") | is_reconnected).alias("moved"))
    )
