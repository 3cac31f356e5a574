"""Fraud analysis on the bipartite payment graph of customers and merchants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.fraud.overview import fraud_transactions
from paylake.functions.money import from_cents
from paylake.gold.measures import aggregate_measures
from paylake.operators import graph
from paylake.operators.joins import lookup_join
from paylake.sources import scratch

# Node ids are prefixed with the party type so that customer and merchant ids cannot collide.
_CUSTOMER, _MERCHANT = "C", "M"


def build_fraud_edges(payments: DataFrame) -> DataFrame:
    """Aggregate fraudulent payments into ``frauds`` and ``cents`` per customer-merchant pair."""
    edges = aggregate_measures(
        fraud_transactions(payments), "customer_id", "merchant_id"
    )
    return edges.select("customer_id", "merchant_id", "frauds", "cents")


def fraud_rings(payments: DataFrame) -> DataFrame:
    """Assign each customer in the fraud graph to a ring (a connected component).

    A ring's id is its smallest customer id. Each customer is first contracted into one of their
    merchants (the *anchor*), so connected components runs on the much smaller merchant graph.
    """
    edges = scratch.spill(build_fraud_edges(payments))
    customers = scratch.spill(
        edges.groupBy("customer_id").agg(
            F.min("merchant_id").alias("node"),
            F.sum("frauds").alias("frauds"),
            F.sum("cents").alias("cents"),
        )
    )
    anchored_edges = lookup_join(
        edges, customers.select("customer_id", "node"), "customer_id", "inner"
    )
    components = graph.connected_components(
        anchored_edges.select(
            F.col("node").alias("src"), F.col("merchant_id").alias("dst")
        )
    )
    merchants = edges.select(F.col("merchant_id").alias("node")).distinct()
    parties = lookup_join(
        customers.unionByName(merchants, allowMissingColumns=True), components, "node"
    )
    members = scratch.spill(
        parties.withColumn("component", F.coalesce("component", "node"))
    )
    rings = members.groupBy("component").agg(
        F.min("customer_id").alias("ring_id"),
        F.count("customer_id").alias("ring_customers"),
        F.count_if(F.isnull("customer_id")).alias("ring_merchants"),
        F.sum("frauds").alias("ring_frauds"),
        from_cents(F.sum("cents")).alias("ring_fraud_aud"),
    )
    ring_customers = members.where(F.isnotnull("customer_id")).select(
        "customer_id", "component"
    )
    return lookup_join(ring_customers, rings, "component", "inner").drop("component")


def fraud_core(payments: DataFrame) -> DataFrame:
    """Return the fraud graph's 2-core: the edges left after iteratively pruning degree-1 nodes."""
    edges = build_fraud_edges(payments).withColumns(
        {"src": _customer_node_id(), "dst": _merchant_node_id()}
    )
    return graph.two_core(edges).select(
        "customer_id",
        "merchant_id",
        F.col("frauds").alias("fraud_count"),
        from_cents("cents").alias("fraud_amount_aud"),
    )


def fraud_exposure(
    payments: DataFrame, steps: int = 10, self_weight: float = 0.5
) -> DataFrame:
    """Score each party from 0 to 1 based on its own fraud rate and those of its neighbours.

    Each edge is weighted by the number of payments between the two parties.
    """
    customer = _customer_node_id()
    merchant = _merchant_node_id()
    both_directions = F.array(
        F.struct(customer.alias("node"), merchant.alias("neighbour")),
        F.struct(merchant.alias("node"), customer.alias("neighbour")),
    )
    directed_edges = aggregate_measures(payments, "customer_id", "merchant_id").select(
        F.inline(both_directions),
        F.col("payments").alias("weight"),
        F.col("frauds").alias("marked"),
    )
    is_customer = F.col("node").startswith(_CUSTOMER)
    return graph.propagate_scores(directed_edges, steps, self_weight).select(
        F.when(is_customer, "CUSTOMER").otherwise("MERCHANT").alias("party_type"),
        F.substr("node", F.lit(2)).alias("party_id"),
        F.col("weight").alias("transaction_count"),
        F.col("own_share").alias("fraud_share"),
        F.col("score").alias("exposure"),
    )


def _customer_node_id() -> Column:
    return F.concat(F.lit(_CUSTOMER), F.col("customer_id").cast("string"))


def _merchant_node_id() -> Column:
    return F.concat(F.lit(_MERCHANT), "merchant_id")
