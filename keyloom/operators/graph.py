"""Traversal algorithms for directed graphs, represented as DataFrames of ``src`` to ``dst`` edges.

All handle cycles and have no depth limit. Each pass writes its state to the shared checkpoint
directory and uses metrics collected during that write to check for convergence.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.relational import null_safe_join, union_all
from keyloom.sources.scratch import ScratchTable, read_tables

# Number of hops traversed between checkpoints.
_HOPS_PER_PASS = 4

# Path lengths around a cycle double on every pass, so they are capped to prevent overflow.
_ENDLESS = 2**61


def find_reachable_nodes(
    edges: DataFrame,
    *,
    seeds: DataFrame | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return every ``node`` reachable from each ``seed``, including itself, with the minimum ``hops``.

    ``seeds`` and ``targets`` are single-column DataFrames of nodes. By default, every node with an
    outgoing edge is a seed and every node is a target. If either is given, the cost scales with the
    result size, regardless of how many paths connect other nodes.
    """
    if seeds is None:
        seed_nodes = edges.select("src")
        paths = _find_paths_to_targets(edges, targets)
    else:
        seed_nodes = seeds.toDF("src")
        paths = _filter_by_targets(
            _reverse_paths(_find_paths_to_targets(_reverse_paths(edges), seeds)),
            targets,
        )
    self_paths = _filter_by_targets(
        seed_nodes.selectExpr("src", "src AS dst", "0 AS hops"), targets
    )
    return _keep_shortest_paths(self_paths, paths).toDF("seed", "node", "hops")


def count_reachable_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Count reachable targets for each ``seed`` with an outgoing edge, with ``hops`` to the nearest one."""
    seeds = edges.select(F.col("src").alias("seed"))
    paths = union_all(find_reachable_nodes(edges, targets=targets), seeds)
    return paths.groupBy("seed").agg(
        F.count("node").alias("target_qty"), F.min("hops").alias("hops")
    )


def assign_load_waves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``nodes`` or ``edges`` a ``wave``: the length of its longest outgoing path.

    The wave is null for nodes that can reach a cycle. Self-loops are ignored.

    Uses rake and compress from Miller and Reif, "Parallel Tree Contraction and Its Application" (1985).
    Each pass extends every open path past its current endpoint, unless that node has multiple open
    paths of its own. The number of open paths therefore never grows, and a chain of n nodes takes about
    log n passes. Once a pass closes no paths, those still open lead into a cycle.
    """
    initial = edges.where("src <> dst").selectExpr(
        "stack(2, src, dst, 1L, dst, NULL, 0L) AS (src, dst, hops)"
    )
    paths = ScratchTable(initial.distinct(), open_qty=F.count("dst"))
    prev_open_count = None
    while paths.metrics["open_qty"] not in (0, prev_open_count):
        prev_open_count = paths.metrics["open_qty"]
        paths = paths.advance(_contract(paths.rows), open_qty=F.count("dst"))
    return (
        union_all(paths.rows, nodes.toDF("src").withColumn("hops", F.lit(0)))
        .groupBy(F.col("src").alias("node"))
        .agg(F.when(F.count("dst") == 0, F.max("hops")).cast("int").alias("wave"))
    )


def build_tree_paths(nodes: DataFrame, separator: str = "/") -> DataFrame:
    """Compute ``root``, ``depth`` and ``path`` from rows of ``node`` (unique), ``parent`` and ``name``.

    All three are null if an ancestor is missing or part of a cycle. Uses pointer jumping: each pass
    prepends the partial path of a node's next ancestor, doubling the distance covered.
    """
    metrics = {"rooted_qty": F.count_if(F.isnull("next")), "node_qty": F.count("*")}
    initial = nodes.selectExpr(
        "node",
        "parent AS next",
        "node AS root",
        "0 AS depth",
        "coalesce(name, '') AS path",
    )
    state = ScratchTable(initial, **metrics)
    prev_rooted_count = 0
    while prev_rooted_count < state.metrics["rooted_qty"] < state.metrics["node_qty"]:
        prev_rooted_count = state.metrics["rooted_qty"]
        ancestors = state.rows.toDF(
            "next", "next_above", "root_above", "depth_above", "path_above"
        )
        extended = state.rows.join(ancestors, "next").select(
            "node",
            F.col("next_above").alias("next"),
            F.col("root_above").alias("root"),
            F.expr("depth + 1 + depth_above AS depth"),
            F.concat_ws(separator, "path_above", "path").alias("path"),
        )
        state = state.advance(
            union_all(state.rows.where("next IS NULL"), extended), **metrics
        )
    return nodes.select("node").join(
        state.rows.where("next IS NULL").drop("next"), "node", "left"
    )


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with the smallest node in its connected ``component``.

    Edge direction is ignored. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never add edges and need few passes
    even for long chains. Converges when every node points directly to its component's smallest node.
    """
    canonical_edges = edges.where("src <> dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    state = ScratchTable(canonical_edges.distinct(), moved_qty=F.count("*"))
    while state.metrics["moved_qty"]:
        current_edges = state.rows.select("high", "low")
        large_star = null_safe_join(
            current_edges, _min_neighbor(current_edges).toDF("low", "lowest"), ["low"]
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        small_star = null_safe_join(
            large_star, _min_neighbor(large_star), ["high"]
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        distinct_edges = small_star.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        state = state.advance(distinct_edges, moved_qty=F.count_if("moved"))
    leaves = state.rows.selectExpr("high AS node", "low AS component")
    roots = state.rows.selectExpr("low AS node", "low AS component").distinct()
    return union_all(leaves, roots)


def _contract(paths: DataFrame) -> DataFrame:
    """Run one contraction pass of ``assign_load_waves``. A path is open until its ``dst`` is null."""
    outgoing_stats = paths.groupBy("src").agg(
        F.expr("count(dst) AS way_qty"),
        F.expr("max(if(dst IS NULL, hops, 0)) AS ended_hops"),
        F.expr("max(if(dst IS NULL, 0, hops)) AS onward_hops"),
        F.expr("max(dst) AS onward"),
    )
    contractible = outgoing_stats.where("way_qty <= 1").withColumnRenamed("src", "dst")
    extended = null_safe_join(
        paths.where("dst IS NOT NULL"), contractible, ["dst"]
    ).selectExpr(
        "src",
        """stack(
            2,
            if(way_qty IS NULL, dst, onward), hops + coalesce(onward_hops, 0),
            NULL, hops + coalesce(ended_hops, 0)
        ) AS (dst, hops)""",
    )
    max_hops = F.least(F.max("hops"), F.lit(_ENDLESS)).alias("hops")
    return (
        union_all(paths.where("dst IS NULL"), extended)
        .groupBy("src", "dst")
        .agg(max_hops)
    )


def _find_paths_to_targets(edges: DataFrame, targets: DataFrame | None) -> DataFrame:
    """Return paths (``src``, ``dst``, ``hops``) that end at a target, including all shortest paths.

    Most nodes in a membership graph have no incoming edges and can only start a path.
    They are excluded from the traversal and joined back at the end.
    """
    steps = edges.where("src <> dst").selectExpr("src", "dst", "1 AS hops").distinct()
    with ScratchTable(
        null_safe_join(
            steps, _distinct_nodes(edges, "dst", "src"), ["src"], "left_semi"
        )
    ) as inner_edges:
        inner_paths = _reverse_bfs(inner_edges.rows, targets)
    extended = _as_incoming_edges(steps).join(inner_paths, "src").where("before <> dst")
    return union_all(
        _filter_by_targets(steps, targets),
        extended.selectExpr("before AS src", "dst", "hops + 1 AS hops"),
    )


def _reverse_bfs(steps: DataFrame, targets: DataFrame | None) -> DataFrame:
    """Find the shortest paths to the targets with a reverse breadth-first search.

    Only the frontier (the paths found by the previous hop) is joined to the edges, so each path is
    extended and written only once.

    A hop never changes a path's ``dst``. If the edges are small enough to broadcast, a whole pass needs
    only one shuffle on ``dst``; otherwise Spark is free to split the skewed partition of a hot target.
    Hop counts restart at zero in every pass so that all passes reuse the same generated code.
    """
    checkpoints = []
    frontier = _filter_by_targets(steps, targets)
    while True:
        visited = read_tables(checkpoints) if checkpoints else frontier.limit(0)
        paths = frontier.hint("rebalance", "dst").withColumn("hops", F.lit(0))
        for hops in range(_HOPS_PER_PASS):
            paths = _one_hop_back(paths, steps, hops).join(
                visited, ["src", "dst"], "left_anti"
            )
        checkpoints.append(ScratchTable(paths, longest=F.max("hops")))
        if checkpoints[-1].metrics["longest"] != _HOPS_PER_PASS:
            passes = zip(checkpoints, count(1, _HOPS_PER_PASS))
            return union_all(
                *[
                    table.rows.withColumn("hops", F.col("hops") + offset)
                    for table, offset in passes
                ]
            )
        frontier = checkpoints[-1].rows.where(f"hops = {_HOPS_PER_PASS}")


def _one_hop_back(paths: DataFrame, steps: DataFrame, hops: int) -> DataFrame:
    """Extend paths of length ``hops`` backward by one edge and merge them with the existing paths."""
    incoming_edges = _as_incoming_edges(steps).withColumnRenamed("src", "via")
    joined = paths.join(
        incoming_edges, F.expr(f"via = if(hops = {hops}, src, NULL)"), "left"
    )
    candidates = joined.selectExpr(
        "inline(array(struct(src, hops), struct(before AS src, hops + 1 AS hops)))",
        "dst",
    )
    return _keep_shortest_paths(candidates.where("src <> dst"))


def _as_incoming_edges(steps: DataFrame) -> DataFrame:
    return steps.selectExpr("src AS before", "dst AS src")


def _keep_shortest_paths(*paths: DataFrame) -> DataFrame:
    return union_all(*paths).groupBy("src", "dst").agg(F.min("hops").alias("hops"))


def _reverse_paths(paths: DataFrame) -> DataFrame:
    return paths.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def _distinct_nodes(edges: DataFrame, endpoint_column: str, name: str) -> DataFrame:
    return edges.select(endpoint_column).toDF(name).distinct()


def _filter_by_targets(paths: DataFrame, targets: DataFrame | None) -> DataFrame:
    return (
        paths
        if targets is None
        else null_safe_join(paths, targets.toDF("dst").distinct(), ["dst"], "left_semi")
    )


def _min_neighbor(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
