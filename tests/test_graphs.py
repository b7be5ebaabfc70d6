"""Tests comparing graph, proximity and matching operators with brute-force reference implementations."""

import itertools
import math
import random

import numpy as np
import pytest

from stopclock.functions import geo
from stopclock.operators import graphs, proximity
from stopclock.operators.pagerank import pagerank
from stopclock.plans import network
from tests.support import create_df, to_sorted_tuples, values


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def haversine_miles(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 3958.8 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def exact_pagerank(nodes, edges) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def test_forest_roots_for_deep_chain_and_wide_star(spark):
    edges = [(n + 1, n) for n in range(300)] + [(n, -1) for n in range(1000, 1200)]
    roots_df = graphs.find_forest_roots(
        create_df(spark, edges, "node long, parent long")
    )
    assert to_sorted_tuples(roots_df) == [(n, 0, n) for n in range(1, 301)] + [
        (n, -1, 1) for n in range(1000, 1200)
    ]


def test_connected_components_match_reference_on_mixed_topologies(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((150, n) for n in range(100, 151)),
        (160, 161),
        (161, 160),
    ]
    components_df = graphs.connected_components(
        spark.range(170).toDF("node"), create_df(spark, edges, "a long, b long")
    )
    assert dict(to_sorted_tuples(components_df)) == reference_connected_components(
        range(170), edges
    )


def test_pagerank_on_directed_cycle_with_dangling_nodes(spark):
    edges = [(n, (n + 1) % 25, 1 + n % 3) for n in range(25)] + [
        (3, 25, 1),
        (26, 0, 5),
        (27, 28, 1),
        (28, 27, 1),
    ]
    scores_df = pagerank(
        spark.range(30).toDF("node"),
        create_df(spark, edges, "source long, target long, weight long"),
    )
    assert dict(to_sorted_tuples(scores_df)) == pytest.approx(
        exact_pagerank(range(30), edges), rel=2e-8
    )


def test_pagerank_on_star_graph(spark, monkeypatch):
    monkeypatch.setattr("stopclock.operators.pagerank.PART_LINKS", 10)
    edges = [edge for n in range(1, 50) for edge in ((0, n, n), (n, 0, 1))]
    scores_df = pagerank(
        spark.range(50).toDF("node"),
        create_df(spark, edges, "source long, target long, weight long"),
    )
    assert dict(to_sorted_tuples(scores_df)) == pytest.approx(
        exact_pagerank(range(50), edges), rel=2e-8
    )


def test_no_nodes_are_reachable_from_unknown_origin(spark, small_sample):
    assert set(
        values(network.fewest_rides(spark, small_sample, "nowhere"), "rides")
    ) == {None}
    assert set(
        values(network.earliest_arrival(spark, small_sample, "nowhere"), "earliest_at")
    ) == {None}


def make_node_points(spark, positions):
    df = create_df(
        spark,
        [(n, *position) for n, position in enumerate(positions)],
        "node long, north double, east double",
    )
    return df.select("node", geo.point("north", "east").alias("point"))


@pytest.mark.parametrize("direct_comparisons", [1, proximity.MAX_DIRECT_COMPARISONS])
def test_spanning_edges_produce_same_components_as_all_nearby_pairs(
    spark, direct_comparisons
):
    rng = random.Random(2)
    centres = [(rng.uniform(0, 0.025), rng.uniform(179.99, 180.015)) for _ in range(50)]
    positions = [
        (lat + rng.uniform(0, 5e-4), lon + rng.uniform(0, 5e-4))
        for lat, lon in centres * 6
    ]
    nodes = range(len(positions))
    nearby_pairs = [
        (a, b)
        for a, b in itertools.combinations(nodes, 2)
        if haversine_miles(positions[a], positions[b]) <= 0.15
    ]
    edges = to_sorted_tuples(
        proximity.build_spanning_edges(
            make_node_points(spark, positions), 0.15, direct_comparisons
        )
    )
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, nearby_pairs)


def test_spanning_edge_count_is_linear_for_densely_clustered_stops(spark):
    positions = [(41 + n * 1e-8, -87.0) for n in range(3000)] + [(41.002, -87.0)] * 3000
    edges = to_sorted_tuples(
        proximity.build_spanning_edges(make_node_points(spark, positions), 0.15)
    )
    assert len(edges) < len(positions) + 10
    assert (0, 3000) in edges


def test_splitting_dense_cell_into_groups_preserves_join_results(spark):
    points_df = make_node_points(spark, [(41 + n * 1e-4, -87.0) for n in range(40)])
    left_df, right_df = (points_df.withColumnRenamed("node", alias) for alias in "ab")
    expected = [(a, b) for a in range(40) for b in range(40) if abs(a - b) <= 14]
    assert (
        to_sorted_tuples(
            proximity.join_within_distance(left_df, right_df, 0.1, group=4), "a", "b"
        )
        == expected
    )
