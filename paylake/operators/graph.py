"""Iterative algorithms on undirected graphs, implemented with joins and aggregations.

An edge table has the non-null columns ``src`` and ``dst``. No step collects a node's adjacency
list, so a high-degree node costs no more than its edges do. Each iteration is checkpointed to
shared storage, which keeps query plans small and limits recomputation after an executor is lost.
Intermediate checkpoints are released at the end.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.joins import lookup_join, semi_join, anti_join
from paylake.sources import scratch

# Leaf pruning shortens a dangling chain by an edge or two per pass. After this many passes, whole
# chains are removed at once, which is more expensive but bounds the number of passes.
_PASSES_BEFORE_CHAIN_PRUNING = 12
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that has an edge to another node.

    A component is identified by one of its nodes. Each iteration merges every node into a nearby
    node with a small hash. This contracts any graph, even a long chain, by a constant factor, so
    the number of iterations is logarithmic. See Bögeholz, Brand and Todor, "In-database connected
    component analysis" (ICDE 2020).
    """
    merge_dfs = []
    edges = edges.select("src", "dst").where("src <> dst")
    with scratch.workspace(edges.sparkSession) as spill:
        for salt in count():
            merge_dfs.append(spill(_find_merge_targets(edges, salt)))
            edges = spill(_contract_edges(edges, merge_dfs[-1]))
            if not edges.count():
                break
        components_df = merge_dfs.pop()
        while merge_dfs:
            final_labels_df = components_df.toDF("component", "final")
            components_df = lookup_join(
                merge_dfs.pop(), final_labels_df, "component"
            ).select("node", F.coalesce("final", "component").alias("component"))
        return scratch.spill(components_df)


def two_core(edges: DataFrame) -> DataFrame:
    """Return the edges of the 2-core, the largest subgraph in which every node has degree >= 2.

    Other columns are preserved. ``edges`` must contain each pair of nodes at most once, and no
    self-loops.
    """
    with scratch.workspace(edges.sparkSession) as spill:
        edges = spill(edges)
        edge_count = edges.count()
        for iteration in count(1):
            prune_chains = iteration % _PASSES_BEFORE_CHAIN_PRUNING == 0
            chains_df = _find_dangling_chains(edges, spill) if prune_chains else None
            for endpoint in ("src", "dst"):
                to_prune_df = (
                    chains_df
                    if prune_chains
                    else _compute_degrees(edges).where("degree = 1")
                )
                edges = anti_join(
                    edges, to_prune_df.withColumnRenamed("node", endpoint), endpoint
                )
            edges, previous_count = spill(edges), edge_count
            if (edge_count := edges.count()) in (0, previous_count):
                return scratch.spill(edges)


def propagate_scores(
    directed_edges: DataFrame, num_steps: int, self_weight: float
) -> DataFrame:
    """Propagate scores over a weighted graph and return ``(node, weight, own_share, score)``.

    ``directed_edges`` has one row per ``node`` and ``neighbour``, in both directions, with a
    ``weight`` and the ``marked`` portion of that weight. A node's initial score is the marked
    fraction of its total weight. Each step blends that initial score, weighted by ``self_weight``,
    with the weighted mean of the neighbours' scores. Steps between two checkpoints reuse one
    shuffle of the edges.
    """
    directed_edges = scratch.spill(directed_edges)
    total_weight = F.sum("weight")
    initial_score = F.sum("marked") / total_weight
    neighbour_mean = F.sum(F.col("weight") * F.col("score")) / total_weight
    node_aggregates = [total_weight.alias("weight"), initial_score.alias("own_share")]
    blended_score = (
        initial_score * self_weight + neighbour_mean * (1 - self_weight)
    ).alias("score")
    nodes = directed_edges.groupBy("node").agg(
        *node_aggregates, initial_score.alias("score")
    )
    for step in range(num_steps):
        scores_df = nodes.select(F.col("node").alias("neighbour"), "score")
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores_df = scratch.spill(scores_df)
        nodes = (
            lookup_join(directed_edges, scores_df, "neighbour")
            .groupBy("node")
            .agg(*node_aggregates, blended_score)
        )
    return nodes


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or, if lower, that node's lowest-hash neighbour.

    The second hop contracts a hub and all its leaves in one iteration.
    """
    both_directions = F.array(
        F.struct(F.col("src").alias("node"), F.col("dst").alias("neighbour")),
        F.struct(F.col("dst").alias("node"), F.col("src").alias("neighbour")),
    )
    sort_key = F.struct(F.xxhash64(F.lit(salt), "neighbour").alias("rank"), "neighbour")
    one_hop_df = (
        edges.select(F.inline(both_directions))
        .groupBy("node")
        .agg(F.min(sort_key).alias("first"))
    )
    two_hop_df = lookup_join(
        one_hop_df.withColumn("via", F.col("first.neighbour")),
        one_hop_df.toDF("via", "second"),
        "via",
    )
    return two_hop_df.select(
        "node", F.least("first", "second")["neighbour"].alias("component")
    )


def _contract_edges(edges: DataFrame, merge_targets_df: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, merge_targets_df.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    new_endpoints = ("new_src", "new_dst")
    return (
        edges.where("new_src <> new_dst")
        .select(
            F.least(*new_endpoints).alias("src"),
            F.greatest(*new_endpoints).alias("dst"),
        )
        .distinct()
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints_df = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return endpoints_df.groupBy("node").agg(F.count("*").alias("degree"))


def _find_dangling_chains(edges: DataFrame, spill: scratch.Spill) -> DataFrame:
    """Return the leaves and the nodes connected to a leaf through degree-two nodes only."""
    low_degree_df = spill(_compute_degrees(edges).where("degree <= 2"))
    leaves_df = low_degree_df.where("degree = 1").select("node")
    for endpoint in ("src", "dst"):
        edges = semi_join(
            edges, low_degree_df.withColumnRenamed("node", endpoint), endpoint
        )
    chains_df = connected_components(edges)
    dangling_df = semi_join(
        chains_df, semi_join(chains_df, leaves_df, "node"), "component"
    )
    return dangling_df.select("node").union(leaves_df)
