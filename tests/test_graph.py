"""Compare graph algorithms with brute-force implementations, including on worst-case graphs."""

from collections import Counter, defaultdict
from random import Random

import pytest

from paylake.fraud.network import fraud_exposure, fraud_rings
from paylake.operators import graph
from paylake.sources import scratch
from tests.compare import collect_by_key, collect_sorted_tuples, collect_tuples
from tests.rows import clean_payments, fraud, payment, create_df


def chain(first, last):
    return [(node, node + 1) for node in range(first, last)]


def random_edges():
    rng = Random(1)
    return sorted({tuple(sorted(rng.sample(range(400), 2))) for _ in range(300)})


def brute_force_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return set(map(frozenset, components))


def brute_force_two_core(edges):
    degree = Counter(node for edge in edges for node in edge)
    remaining_edges = [edge for edge in edges if min(degree[node] for node in edge) > 1]
    return (
        sorted(edges)
        if remaining_edges == edges
        else brute_force_two_core(remaining_edges)
    )


def collect_components(spark, edges):
    nodes_by_component = defaultdict(set)
    labels_df = graph.connected_components(
        create_df(spark, "src bigint, dst bigint", edges)
    )
    for node, component in collect_by_key(labels_df, "node", "component").items():
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return set(map(frozenset, nodes_by_component.values()))


@pytest.fixture
def spills(monkeypatch):
    """Record every intermediate DataFrame spilled during the test."""
    spilled_dfs, original_spill = [], scratch.spill

    def recording_spill(df):
        spilled_dfs.append(df)
        return original_spill(df)

    monkeypatch.setattr(scratch, "spill", recording_spill)
    return spilled_dfs


def test_connected_components_on_random_graph(spark):
    assert collect_components(spark, random_edges()) == brute_force_components(
        random_edges()
    )


def test_connected_components_converges_quickly_on_long_chain_and_hub(spark, spills):
    edges = chain(0, 2000) + [(-1, leaf) for leaf in range(3000, 5000)]
    assert collect_components(spark, edges) == brute_force_components(edges)
    assert len(spills) <= 30


def test_two_core_on_random_graph(spark):
    core_df = graph.two_core(create_df(spark, "src bigint, dst bigint", random_edges()))
    assert collect_sorted_tuples(core_df) == brute_force_two_core(random_edges()) != []


def test_two_core_prunes_long_tail_quickly_and_keeps_bridge_between_cycles(
    spark, spills
):
    cycles_and_bridge = [*chain(0, 60), (0, 10), (50, 60)]
    tail = [(30, 100), *chain(100, 700)]
    core_df = graph.two_core(
        create_df(spark, "src bigint, dst bigint", cycles_and_bridge + tail)
    )
    assert collect_sorted_tuples(core_df) == sorted(cycles_and_bridge)
    assert len(spills) <= 50


def test_merchant_and_customer_with_same_id_are_distinct_nodes(spark):
    rows = [
        fraud("a", customer_id=1, merchant_id="2"),
        fraud("b", customer_id=2, merchant_id="1"),
    ]
    assert collect_sorted_tuples(fraud_rings(clean_payments(spark, rows))) == [
        (1, 1, 1, 1, 1, 10.0),
        (2, 2, 1, 1, 1, 10.0),
    ]


def test_single_exposure_step_weights_neighbours_by_payments(spark):
    rows = [
        fraud("a", customer_id=1),
        *[payment(txn_id, customer_id=2) for txn_id in "bcd"],
    ]
    exposure_df = fraud_exposure(clean_payments(spark, rows), steps=1)
    assert dict(collect_tuples(exposure_df, "party_id", "exposure")) == {
        "1": 0.625,
        "2": 0.125,
        "M1": 0.25,
    }
