"""Graph algorithms on edge tables (``src``, ``dst``), implemented as iterative joins and aggregations.

Each runs to convergence rather than for a fixed number of iterations, and materializes its state to
the shared directory between jobs. When every node is active in every iteration, several iterations are
chained into one Spark job so the edges are shuffled only once. Self-loops carry each node's state
forward, so an iteration reads the state only once. Edges of high-degree nodes are salted.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit

from hitboard import tuning
from hitboard.operators.joins import SaltedRows, lookup_join
from hitboard.workspace import materialize, get_table_size

_STEPS_PER_JOB = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node``. Edges must have a positive ``weight``.

    Scores sum to 1, and their L1 error is below ``tolerance``.

    Teleports and jumps from dangling nodes are both uniform, so the scores are proportional to the
    solution of ``x = teleport + damping * P'x`` for any constant ``teleport``. This avoids a global sum per
    iteration. ``teleport`` is adjusted between jobs to keep the total stable, which only speeds up convergence.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(edges)
    nodes = materialize(
        edges.select("src", "weight")
        .unionByName(edges.select(col("dst").alias("src"), lit(0).alias("weight")))
        .groupBy("src")
        .agg(F.sum("weight").alias("leaving"))
    )
    transitions = lookup_join(edges, nodes, ["src"]).select(
        "src", "dst", (expr("weight / leaving") * damping).alias("share")
    )
    self_loops = nodes.selectExpr("src", "src AS dst", "NULL AS share")
    salted_edges = SaltedRows(materialize(transitions.unionByName(self_loops)), ["src"])

    state = nodes.select("src", lit(1.0).alias("score"))
    teleport = 1 - damping
    while True:
        score = expr(f"coalesce(sum(score * share), 0) + {teleport!r}D AS score")
        prev_score = expr("max(if(share IS NULL, score, NULL)) AS before")
        for _ in range(_STEPS_PER_JOB):
            state = (
                salted_edges.join(_prepare_colocated_join(state))
                .groupBy(expr("dst AS src"))
                .agg(score, prev_score)
            )
        state = materialize(state)
        num_nodes, total, net_delta, l1_delta = state.selectExpr(
            "count(*)", "sum(score)", "sum(score - before)", "sum(abs(score - before))"
        ).first()
        # Each iteration shrinks the error by the damping factor; normalization can at most double it.
        if (
            num_nodes == 0
            or 2 * l1_delta * damping / (1 - damping) <= tolerance * total
        ):
            return state.select(
                col("src").alias("node"), (col("score") / (total or 1.0)).alias("score")
            )
        teleport -= net_delta / num_nodes


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find every ``node`` reachable from ``sources`` (``node``) and its ``depth`` in hops, by breadth-first search.

    ``via`` is the node's smallest predecessor in the previous level, or null for a source. Edges with
    a null endpoint are ignored. Each iteration follows only the frontier's outgoing edges, and no
    other edges are shuffled as long as the frontier is small enough to broadcast.
    """
    edges = materialize(edges.select("src", "dst").dropna())
    origins = sources.selectExpr(
        "node AS src", "0 AS depth", "nullif(node, node) AS via"
    )
    visited = frontier = materialize(origins.distinct())
    for depth in itertools.count(1):
        frontier = materialize(
            lookup_join(edges, frontier, ["src"], "left_semi")
            .groupBy("dst")
            .agg(F.min("src").alias("via"))
            .selectExpr("dst AS src", f"{depth} AS depth", "via")
            .join(visited, "src", "left_anti")
        )
        if not get_table_size(frontier).rows:
            return visited.withColumnRenamed("src", "node")
        visited = visited.unionByName(frontier)
        if depth % _STEPS_PER_JOB == 0:
            visited = materialize(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of an undirected graph with its ``component``, identified by a representative node.

    Each node is assigned to the node with the smallest hash within a few hops, and the graph is
    contracted to these clusters. Reseeding the hash each round shrinks the graph by a constant factor,
    so even a long chain takes a logarithmic number of jobs. For large graphs, a single aggregation
    first contracts pairs and stars. Once the graph is small, label propagation runs without shuffles.
    """
    levels = []
    edges = materialize(edges.select("src", "dst"))
    while not levels or get_table_size(edges).rows:
        if get_table_size(edges).rows <= tuning.SMALL_GRAPH_EDGES.get(
            edges.sparkSession
        ):
            clusters = materialize(
                _propagate_min_label_single_task(edges, seed=len(levels))
            )
        else:
            clusters = materialize(
                _propagate_min_label(edges, seed=len(levels))
                if levels
                else _label_by_min_neighbor(edges)
            )
        levels.append(clusters)
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges, clusters.withColumnRenamed("node", endpoint), [endpoint]
            ).drop(endpoint)
            edges = edges.withColumnRenamed("component", endpoint)
        edges = materialize(
            edges.filter("src <> dst")
            .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
            .distinct()
        )

    components = levels.pop()
    for level in reversed(levels):
        merged = lookup_join(
            level,
            components.selectExpr("node AS component", "component AS merged"),
            ["component"],
            "left",
        )
        components = materialize(
            merged.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return components


def _label_by_min_neighbor(edges: DataFrame) -> DataFrame:
    return (
        _symmetrize_with_self_loops(edges)
        .groupBy(col("dst").alias("node"))
        .agg(F.min("src").alias("component"))
    )


def _propagate_min_label(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = materialize(_symmetrize_with_self_loops(edges).distinct())
    salted_edges = SaltedRows(symmetric_edges, ["src"])

    def aggregate_min_label(messages: DataFrame) -> DataFrame:
        return messages.groupBy(col("dst").alias("src")).agg(
            F.min("label").alias("label")
        )

    state = aggregate_min_label(_with_initial_label(symmetric_edges, seed))
    for _ in range(_STEPS_PER_JOB - 1):
        state = aggregate_min_label(salted_edges.join(_prepare_colocated_join(state)))
    return state.selectExpr("src AS node", "label.node AS component")


def _propagate_min_label_single_task(edges: DataFrame, seed: int) -> DataFrame:
    labelled = _with_initial_label(
        _symmetrize_with_self_loops(edges.coalesce(1)).distinct(), seed
    )
    for endpoint in ("dst", "src") * _STEPS_PER_JOB:
        labelled = labelled.withColumn(
            "label", F.min("label").over(Window.partitionBy(endpoint))
        )
    return labelled.filter("src = dst").selectExpr(
        "src AS node", "label.node AS component"
    )


def _symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, plus a self-loop for each endpoint."""
    endpoint_pairs = itertools.product(("src", "dst"), repeat=2)
    return edges.select(
        inline(
            array(
                *(
                    expr(f"struct({src} AS src, {dst} AS dst)")
                    for src, dst in endpoint_pairs
                )
            )
        )
    )


def _with_initial_label(edges: DataFrame, seed: int) -> DataFrame:
    return edges.withColumn(
        "label", expr(f"struct(xxhash64({seed}, src) AS hash, src AS node)")
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``src`` to its terminal node (``dst``) and the number of ``hops`` needed to reach it.

    Each node must have at most one outgoing edge. Nodes in or leading into a cycle are dropped.
    Pointer jumping makes the distance covered grow geometrically with each job. If a job resolves
    no new chains, the remaining ones never terminate.
    """
    pointers = materialize(
        edges.select("src", "dst", lit(1).cast("bigint").alias("hops"))
    )
    max_hops = 1
    num_unresolved = pointers.count()
    prev_unresolved = None
    while num_unresolved not in (0, prev_unresolved):
        successors = pointers.selectExpr(
            "src AS next_src", "dst AS next_dst", "hops AS next_hops"
        )
        for jumps in range(1, _STEPS_PER_JOB):
            # Resolved pointers join on their own src to avoid skew, since many may share the same dst.
            is_unresolved = f"hops = {jumps * max_hops}"
            pointers = pointers.join(
                successors, expr(f"if({is_unresolved}, dst, src) = next_src"), "left"
            ).selectExpr(
                "src",
                f"if({is_unresolved}, coalesce(next_dst, dst), dst) AS dst",
                f"if({is_unresolved}, hops + coalesce(next_hops, 0), hops) AS hops",
            )
        pointers = materialize(pointers)
        max_hops *= _STEPS_PER_JOB
        prev_unresolved = num_unresolved
        num_unresolved = pointers.filter(col("hops") == max_hops).count()
    return pointers.filter(col("hops") < max_hops)


def _prepare_colocated_join(state: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so the state, already partitioned by node, needs no sort or extra shuffle."""
    return state.hint("shuffle_hash")
