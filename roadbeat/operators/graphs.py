"""Shortest paths, connected components and PageRank implemented as iterative joins.

Each pass runs a few steps and then checkpoints its state to shared storage, so query plans stay
small and losing an executor recomputes at most one pass. Passes continue until convergence,
regardless of the graph's diameter.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from roadbeat.operators.joins import null_safe_join
from roadbeat.operators.partitions import estimate_shuffle_partitions
from roadbeat.workspace import iterate, materialize

_HOPS_PER_PASS = 8
# Reachability zones are computed once a search exceeds this many labels per pair and edge, and
# recomputed each time the label count doubles.
_LABEL_SKEW_THRESHOLD = 8
# Every hop in a pass sorts a task's labels, so each label uses as much memory as several readings.
_LABEL_WEIGHT = 5
_WALK_STEPS_PER_PASS = 10


def find_shortest_paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find the shortest path, if any, for each distinct ``source`` and ``target`` in ``pairs``.

    ``edges`` has ``tail``, ``head`` and a positive ``cost``. If it also has ``link``, the result
    includes the ``path`` of links as well as its ``cost``; ties are then broken by fewest links,
    then by lexicographic order of the path.
    """
    edges = materialize(edges, "edges")
    joined_pairs = pairs.join(
        edges.select("head").distinct(), col("target") == col("head"), "left"
    )
    candidates = joined_pairs.filter(
        "source = target OR source IS NOT NULL AND head IS NOT NULL"
    )
    return _labels_to_routes(
        _label_correcting_search(edges, candidates)
    ).withColumnRenamed("node", "target")


def find_detour_costs(edges: DataFrame, closures: DataFrame) -> DataFrame:
    """Find the minimum ``cost`` from each ``source`` to its ``target``, avoiding link ``closed``.

    Rows with no route are omitted. Rows with the same source and closed link share one search, and
    targets whose only incoming link is the closed one are skipped.
    """
    edges = materialize(edges.withColumnRenamed("link", "closable"), "edges")
    incoming_links = edges.groupBy(col("head").alias("target")).agg(
        when(F.min("closable") == F.max("closable"), F.min("closable")).alias(
            "only_entry"
        )
    )
    candidates = null_safe_join(closures, incoming_links, "target").filter(
        "NOT only_entry <=> closed"
    )
    search_key = struct(col("source").alias("node"), "closed").alias("source")
    routes = _labels_to_routes(
        _label_correcting_search(
            edges, candidates.select(search_key, "target"), origin="source.node"
        )
    )
    return routes.selectExpr(
        "source.node AS source", "node AS target", "source.closed", "cost"
    )


def find_reachable_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each ``node`` reachable from a ``source``, including itself, with its lowest ``cost``."""
    relax = _make_relaxation_step(edges, has_targets=False)

    def run_pass(labels: DataFrame, _: int) -> DataFrame:
        candidates = relax(labels.filter("label.open"))
        for _ in range(_HOPS_PER_PASS - 1):
            candidates = relax(candidates.groupBy("source", "node").agg(_best_label()))
        closed_labels = labels.filter("NOT label.open")
        return (
            closed_labels.union(candidates).groupBy("source", "node").agg(_best_label())
        )

    origins = sources.select(
        "source", col("source").alias("node"), _initial_label(edges, 0.0)
    )
    return _labels_to_routes(
        iterate(origins.distinct(), run_pass, col("label.open"), "routes")
    )


def _label_correcting_search(
    edges: DataFrame, pairs: DataFrame, origin: str = "source"
) -> DataFrame:
    """Run a label-correcting search from all sources at once and return the target labels.

    A label is the best known route from a source to a node. It stays open until the node's outgoing
    edges have been relaxed. Targets start at infinite cost, and after each hop a label is pruned if
    it costs more than every target it might reach. Once a source has no open labels, only its
    targets are kept. As long as the edges are small enough to broadcast, each pass needs a single
    shuffle. The partition count scales with the number of labels.
    """

    def make_endpoint(node_col: str, cost: float, is_target: bool) -> Column:
        state = lit(is_target).alias("wanted"), lit(0).cast("long").alias("zone")
        return struct(col(node_col).alias("node"), _initial_label(edges, cost), *state)

    endpoints = array(
        make_endpoint(origin, 0.0, is_target=False),
        make_endpoint("target", math.inf, is_target=True),
    )
    initial_labels = materialize(
        pairs.select("source", inline(endpoints)).distinct(), "route-ends"
    )
    rezone_threshold = (
        _LABEL_SKEW_THRESHOLD
        * initial_labels.select(lit(0)).union(edges.select(lit(0))).count()
    )
    relax = _make_relaxation_step(edges, has_targets=True)

    source_window = Window.partitionBy("source")
    cost_limit = F.max(when(col("wanted"), col("label.cost"))).over(
        source_window.orderBy("zone")
    )
    agg_exprs = (
        _best_label(),
        bool_or("wanted").alias("wanted"),
        F.max("zone").alias("zone"),
    )

    def run_pass(labels: DataFrame, pass_index: int) -> DataFrame:
        nonlocal rezone_threshold, relax
        num_labels = labels.count()
        # The first pass starts with only the endpoints, and each hop adds about one label for each.
        num_partitions = estimate_shuffle_partitions(
            labels,
            _LABEL_WEIGHT,
            num_labels if pass_index else num_labels * _HOPS_PER_PASS,
        )
        if pass_index and num_labels > rezone_threshold:
            zones, rezone_threshold = (
                _compute_reachability_zones(edges, seed=pass_index),
                2 * num_labels,
            )
            labels = null_safe_join(labels.drop("zone"), zones, "node", "left").fillna(
                0, "zone"
            )
            zoned_edges = null_safe_join(edges, zones.toDF("head", "head_zone"), "head")
            relax = _make_relaxation_step(
                materialize(zoned_edges, "edges"), has_targets=True
            )
        for _ in range(_HOPS_PER_PASS):
            candidates = relax(labels).repartition(num_partitions, "source")
            best_labels = candidates.groupBy("source", "node").agg(*agg_exprs)
            labels = best_labels.withColumn("limit", cost_limit).filter(
                "label.cost <= limit"
            )
        flagged_labels = labels.withColumn(
            "searching", bool_or("label.open").over(source_window)
        )
        return flagged_labels.filter("wanted OR searching").drop("searching", "limit")

    target_labels = iterate(
        initial_labels, run_pass, while_any=col("label.open"), label="routes"
    )
    return target_labels.filter(col("label.cost") < math.inf)


def _compute_reachability_zones(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``zone``: the minimum hash over all nodes that can reach it.

    Zones never increase along a route, so a label cannot reach a target in a higher zone than its
    own. This stops the search for an unreachable target, which would otherwise traverse the whole
    network. A seed that fails to separate the two only costs time, until a later seed succeeds.
    """
    nodes = edges.select(explode(array("tail", "head")).alias("node")).distinct()
    # Self-loops carry each node's current zone into the next step.
    transitions = edges.select("tail", "head").union(nodes.select("node", "node"))
    transitions = materialize(transitions, "zone-steps")
    previous_zone = when(col("tail") == col("head"), col("zone"))
    agg_exprs = F.min("zone").alias("zone"), F.max(previous_zone).alias("before")

    def run_pass(state: DataFrame, _: int) -> DataFrame:
        for _ in range(_HOPS_PER_PASS):
            messages = transitions.join(state, col("tail").eqNullSafe(col("node")))
            state = messages.groupBy(col("head").alias("node")).agg(*agg_exprs)
        return state

    initial_state = nodes.withColumn("zone", xxhash64("node", lit(seed)))
    return iterate(initial_state, run_pass, col("zone") < col("before"), "zones").drop(
        "before"
    )


def _make_label(fields: dict[str, Column], is_open: bool) -> Column:
    # Structs compare field by field, so among equal routes the closed label sorts first.
    aliased_fields = (value.alias(name) for name, value in fields.items())
    return struct(*aliased_fields, lit(is_open).alias("open")).alias("label")


def _best_label() -> Column:
    return F.min("label").alias("label")


def _empty_path() -> Column:
    return array().cast("ARRAY<STRING>")


def _initial_label(edges: DataFrame, cost: float) -> Column:
    fields = {"cost": lit(cost)}
    if "link" in edges.columns:
        fields |= {"hops": lit(0), "path": _empty_path()}
    return _make_label(fields, is_open=cost < math.inf)


def _make_relaxation_step(
    edges: DataFrame, has_targets: bool
) -> Callable[[DataFrame], DataFrame]:
    """Build a one-hop step that closes every label and relaxes the outgoing edges of open ones.

    Only open labels and target labels keep their path. Paths only break ties between routes with
    the same hop count, and those all arrive in the same hop, before the label is closed.
    """
    closed = {"cost": col("label.cost")}
    extended = {"cost": col("label.cost") + col("cost")}
    if "link" in edges.columns:
        path = concat("label.path", array("link"))
        extended |= {"hops": col("label.hops") + 1, "path": path}
        is_result = col("wanted") if has_targets else lit(True)
        retained_path = when(is_result, col("label.path")).otherwise(_empty_path())
        closed |= {"hops": col("label.hops"), "path": retained_path}
    current = [col("node"), _make_label(closed, is_open=False)]
    successor = [col("head").alias("node"), _make_label(extended, is_open=True)]
    if has_targets:
        zone = col("head_zone" if "head_zone" in edges.columns else "zone")
        current += [col("wanted"), col("zone")]
        successor += [lit(False).alias("wanted"), zone.alias("zone")]
    current = struct(*current)
    successor = struct(*successor)
    candidates = inline(
        when(isnull("head"), array(current)).otherwise(array(current, successor))
    )
    join_condition = (col("node") == col("tail")) & (
        col("label.open") == col("extends")
    )
    if "closable" in edges.columns:
        join_condition &= col("closable") != col("source.closed")
    outgoing = edges.withColumn("extends", lit(True))
    return lambda labels: labels.join(outgoing, join_condition, "left").select(
        "source", candidates
    )


def _labels_to_routes(labels: DataFrame) -> DataFrame:
    return labels.select("source", "node", "label.*").drop("open", "hops")


def with_connected_components(edges: DataFrame, graph_col: str) -> DataFrame:
    """Label each edge with a connected ``component`` id, based on its endpoints ``a`` and ``b``.

    Each value of ``graph_col`` identifies a separate graph. In every pass, each vertex takes the
    lowest-ranked id among itself and its neighbors under a new random ranking. This contraction
    removes a constant fraction of the vertices on average, so even a long chain needs only
    O(log n) passes.
    """

    def contract(edges: DataFrame, pass_index: int) -> DataFrame:
        ranked_endpoints = (
            struct(
                xxhash64(endpoint, lit(pass_index)).alias("rank"),
                col(endpoint).alias("name"),
            )
            for endpoint in ("a", "b")
        )
        id_mapping = (
            edges.withColumn("_new", least(*ranked_endpoints))
            .select(graph_col, explode(array("a", "b")).alias("_vertex"), "_new")
            .groupBy(graph_col, "_vertex")
            .agg(F.min("_new")["name"].alias("_new"))
        )
        for endpoint in ("a", "b"):
            mapped_edges = null_safe_join(
                edges,
                id_mapping.withColumnRenamed("_vertex", endpoint),
                [graph_col, endpoint],
            )
            edges = mapped_edges.withColumn(endpoint, col("_new")).drop("_new")
        return edges

    contracted = iterate(
        edges, contract, while_any=col("a") != col("b"), label="components"
    )
    return contracted.withColumnRenamed("a", "component").drop("b")


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, relative_error: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    With probability ``damping`` the random walk follows an edge from ``tail`` to ``head`` according
    to its transition probability, ``chance``; otherwise, and at dangling nodes, it teleports to a
    random node. Every node starts with a residual of 1, which is propagated until no residual
    exceeds ``relative_error``. The remainder can then add at most that fraction to any node's
    visits, which bounds the error of every score.
    """
    # Self-loops with a null chance carry each node's accumulated visits into the next step.
    self_loops = nodes.select(col("node").alias("tail"), col("node").alias("head"))
    transitions = materialize(
        edges.unionByName(self_loops, allowMissingColumns=True), "walk-steps"
    )
    visits = col("visits") + col("arriving")
    retained_visits = when(isnull("chance"), visits)
    contribution = coalesce(col("arriving") * col("chance") * damping, lit(0.0))
    agg_exprs = F.sum(retained_visits).alias("visits"), F.sum(contribution).alias(
        "arriving"
    )
    # As in null_safe_join, null-safe equality lets Spark split the skewed partition of a hot node.
    join_condition = col("tail").eqNullSafe(col("node"))
    destination = col("head").alias("node")

    def run_pass(state: DataFrame, _: int) -> DataFrame:
        for _ in range(_WALK_STEPS_PER_PASS):
            state = (
                transitions.join(state, join_condition)
                .groupBy(destination)
                .agg(*agg_exprs)
            )
        return state

    initial_state = nodes.select(
        "node", lit(0.0).alias("visits"), lit(1.0).alias("arriving")
    )
    final_state = iterate(
        initial_state,
        run_pass,
        while_any=col("arriving") > relative_error,
        label="walk",
    )
    return final_state.select(
        "node", (visits / final_state.agg(F.sum(visits)).scalar()).alias("score")
    )
