"""Graph traversal tests against reference implementations on small graphs with cycles, self-loops and long chains."""

import random
from collections import Counter
from functools import cache

import pytest

from keyloom.operators import graph, hub_audit
from tests.support import row_multiset, make_df, get_physical_plan, rows, settings


def generate_random_edges():
    rng = random.Random(1)
    random_edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    chain = rng.sample(range(100, 140), 40)
    return [
        *random_edges,
        *random_edges[:5],
        (7, 7),
        (200, 200),
        *zip(chain, chain[1:]),
    ]


EDGES = generate_random_edges()


def expected_hop_counts(seed, edges=EDGES):
    hop_counts, queue = {seed: 0}, [seed]
    for node in queue:
        for src, dst in edges:
            if src == node and dst not in hop_counts:
                hop_counts[dst] = hop_counts[node] + 1
                queue.append(dst)
    return hop_counts


@pytest.fixture
def edges(spark):
    return make_df(spark, "src int, dst int", EDGES)


def make_nodes_df(spark, node_ids):
    return make_df(spark, "node int", zip(node_ids))


def test_reachable_nodes_match_breadth_first_search(edges):
    expected = row_multiset(
        *[
            (seed, *node_hops)
            for seed in dict(EDGES)
            for node_hops in expected_hop_counts(seed).items()
        ]
    )
    assert rows(graph.find_reachable_nodes(edges)) == expected


def test_reachable_nodes_are_filtered_by_seeds_and_targets(spark, edges):
    seeds = [3, 3, 7, 120, 999]
    targets = range(0, 1000, 3)
    result_df = graph.find_reachable_nodes(
        edges, seeds=make_nodes_df(spark, seeds), targets=make_nodes_df(spark, targets)
    )
    expected = [
        (seed, node, hops)
        for seed in set(seeds)
        for node, hops in expected_hop_counts(seed).items()
        if node in targets
    ]
    assert rows(result_df) == row_multiset(*expected)


def test_each_path_is_extended_once_in_cyclic_graph(spark, monkeypatch):
    num_nodes = 60
    degree = 3
    join_counts = []
    original_one_hop_back = graph._one_hop_back
    ring = [
        (node, (node + 2**power) % num_nodes)
        for node in range(num_nodes)
        for power in range(degree)
    ]

    def count_joined_rows(paths_df, edges_df, hops):
        join_counts.append(
            paths_df.where(f"hops = {hops}")
            .join(edges_df.toDF("before", "src", "_"), "src")
            .count()
        )
        return original_one_hop_back(paths_df, edges_df, hops)

    monkeypatch.setattr(graph, "_one_hop_back", count_joined_rows)
    assert (
        graph.find_reachable_nodes(make_df(spark, "src int, dst int", ring)).count()
        == num_nodes * num_nodes
    )
    assert sum(join_counts) == num_nodes * (num_nodes - 1) * degree


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_iteration_uses_one_shuffle_when_edges_are_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    plans = []
    original_scratch_table = graph.ScratchTable

    def capture_plan(paths_df, **metrics):
        plans.append(get_physical_plan(paths_df))
        return original_scratch_table(paths_df, **metrics)

    monkeypatch.setattr(graph, "ScratchTable", capture_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        result_df = graph.find_reachable_nodes(
            make_df(
                spark, "src int, dst int", [(node, (node + 1) % 7) for node in range(7)]
            )
        )
        assert rows(result_df) == row_multiset(
            *[(seed, node, (node - seed) % 7) for seed in range(7) for node in range(7)]
        )
    assert (plans[-1].count("Exchange hashpartitioning") == 1) == (
        broadcast_bytes == "10m"
    )


def test_counts_reachable_targets_and_hops_to_nearest(spark, edges):
    targets, expected = [5, 5, 7, 110], Counter()
    for seed in dict(EDGES):
        hops = [
            hops for node, hops in expected_hop_counts(seed).items() if node in targets
        ]
        expected[seed, len(hops), min(hops, default=None)] += 1
    assert (
        rows(graph.count_reachable_targets(edges, make_nodes_df(spark, targets)))
        == expected
    )


def test_target_reachability_avoids_join_explosion_at_high_degree_node(spark):
    size, target = 20_000, -5
    stack_args = f"-1L, id, id + {size}, -1L, id + {2 * size}, id + {size}"
    star_edges_df = spark.range(size).selectExpr(
        f"stack(3, {stack_args}) AS (src, dst)"
    )
    target_path_df = make_df(
        spark, "src bigint, dst bigint", [(0, -3), (-3, -4), (-4, target), (target, -3)]
    )
    result_df = graph.count_reachable_targets(
        star_edges_df.union(target_path_df), make_nodes_df(spark, [target])
    )
    assert rows(result_df, "hops") == {
        (0,): 1,
        (1,): 1,
        (2,): 1,
        (3,): 1,
        (4,): 1,
        (5,): size,
        (6,): size,
    }


def test_load_wave_is_longest_path_length_or_null_if_cycle_is_reachable(spark):
    non_loop_edges = [(src, dst) for src, dst in EDGES if src != dst and src < 125]
    non_loop_edges += [(300, 301), (301, 302), (302, 301), (302, 303)]
    cycle_nodes = {
        src
        for src, dst in non_loop_edges
        if src in expected_hop_counts(dst, non_loop_edges)
    }

    @cache
    def expected_wave(node):
        if cycle_nodes & expected_hop_counts(node, non_loop_edges).keys():
            return None
        return max(
            (1 + expected_wave(dst) for src, dst in non_loop_edges if src == node),
            default=0,
        )

    result_df = graph.assign_load_waves(
        make_nodes_df(spark, [999, 7]),
        make_df(spark, "src int, dst int", [*non_loop_edges, (7, 7)]),
    )
    assert rows(result_df) == row_multiset(
        *[(node, expected_wave(node)) for node in {999, 7}.union(*non_loop_edges)]
    )


def test_load_waves_converge_in_few_iterations_on_long_chain(spark, monkeypatch):
    calls, original_contract = [], graph._contract
    monkeypatch.setattr(
        graph,
        "_contract",
        lambda paths_df: calls.append(paths_df) or original_contract(paths_df),
    )
    chain = [(node + 1, node) for node in range(1000)] + [
        (node, 0) for node in range(1000)
    ]
    cyclic_edges = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-4, 5)]
    result_df = graph.assign_load_waves(
        make_nodes_df(spark, []),
        make_df(spark, "src int, dst int", chain + cyclic_edges),
    )
    assert rows(result_df) == row_multiset(
        *[(node, None if node < 0 else node) for node in range(-4, 1001)]
    )
    assert len(calls) <= 13


def test_tree_paths_resolve_at_any_depth_and_are_null_for_orphans_and_cycles(spark):
    chain = [
        (node, node - 1 if node else None, None if node == 2 else str(node))
        for node in range(21)
    ]
    unrooted_nodes = [
        (50, 99, "orphan"),
        (51, 50, "its child"),
        (60, 60, "own parent"),
        (70, 71, "a"),
        (71, 70, "b"),
    ]
    names = [name or "" for _, _, name in chain]
    result_df = graph.build_tree_paths(
        make_df(spark, "node int, parent int, name string", chain + unrooted_nodes)
    )
    assert rows(result_df) == row_multiset(
        *[(node, 0, node, "/".join(names[: node + 1])) for node in range(21)],
        *[(node, None, None, None) for node, _, _ in unrooted_nodes],
    )


def test_connected_components_are_labeled_by_min_node_id(edges):
    undirected_edges = EDGES + [edge[::-1] for edge in EDGES]
    components = {
        node: expected_hop_counts(node, undirected_edges)
        for node in dict(undirected_edges)
    }
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert rows(graph.components(edges)) == row_multiset(*expected)


def test_same_as_groups_link_surrogate_keys_transitively_within_one_hub(spark):
    linked_rows = [
        ("h", 1, bk, gk)
        for gk, bks in {"g1": "ez", "g2": "zy", "g3": "yxb", "g4": "x"}.items()
        for bk in bks
    ]
    other_rows = [
        ("h", 1, "a", None),
        ("h", 1, "b", None),
        ("h", 2, "a", "g1"),
        ("i", 1, "a", "g1"),
        ("i", 1, "B", "g1"),
    ]
    hubs_df = make_df(
        spark,
        "hub_nm string, src_stm_id bigint, bk string, gk string",
        linked_rows * 2 + other_rows,
    )
    assert rows(
        hub_audit.find_same_as_groups(hubs_df), "hub_nm", "bk", "group_bk", "group_size"
    ) == row_multiset(
        *[("h", bk, "b", 5) for bk in "bexyz"], ("i", "a", "B", 2), ("i", "B", "B", 2)
    )


def test_empty_graph_returns_no_rows(edges):
    empty_df = edges.where("false")
    assert not rows(graph.find_reachable_nodes(empty_df)) + rows(
        graph.components(empty_df)
    )
    assert not rows(graph.assign_load_waves(empty_df.select("src"), empty_df))
