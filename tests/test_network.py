"""Test the graph jobs against single-machine reference algorithms."""

import heapq
import itertools
import math
import random
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit
from support import (
    NAN,
    append_rows,
    assert_same_rows,
    create_df,
    timestamp_at,
    make_road_link,
    collect_rows,
    query_rows,
    timestamp_string_at,
)

from roadbeat import workspace
from roadbeat.operators import graphs
from roadbeat.plans.network import (
    closures,
    demand_estimation,
    detours,
    routing,
    structure,
)
from roadbeat.sources.folders import glob_paths

# A directed chain, much longer than a search can traverse in one iteration.
CHAIN = [f"c{i:02}" for i in range(24)]


def dijkstra(edges: list[tuple], source: str) -> dict[str, tuple]:
    """Return the cost, hop count and links of the shortest path to each reachable node."""
    shortest, heap = {}, [(0.0, 0, (), source)]
    while heap:
        cost, hops, path, node = heapq.heappop(heap)
        if node not in shortest:
            shortest[node] = (cost, hops, path)
            for link, tail, head, weight in edges:
                if tail == node:
                    heapq.heappush(heap, (cost + weight, hops + 1, (*path, link), head))
    return shortest


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    """Write a random graph with tied routes, a long chain with a costly shortcut, and an isolated link."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("network")
    random_edges = {tuple(rng.choices("abcdefghij", k=2)) for _ in range(30)}
    roads = [
        make_road_link(*endpoints, rng.choice([100.0, 200.0]))
        for endpoints in sorted(random_edges)
    ]
    roads += [
        make_road_link(*endpoints, 100.0)
        for endpoints in itertools.pairwise(["a", *CHAIN])
    ]
    roads += [make_road_link(CHAIN[0], CHAIN[-1], 9000.0), make_road_link("x", "y")]
    links = [row[0] for row in roads]
    nodes = [*"abcdefghijxyz", *CHAIN[::8], CHAIN[-1]]

    demands = [
        (*rng.choices(nodes, k=2), (0, rng.choice([60, 60, 0, None])))
        + (rng.choice([0.5, 2.0, NAN]),)
        for _ in range(300)
    ]
    stats = [
        (
            timestamp_string_at(rng.randrange(180)),
            rng.choice([*links, "?", None]),
            rng.randint(1, 4),
        )
        + (rng.choice([0.0, 4.0, 8.0, 30.0, -1.0, NAN, None]),)
        for _ in range(250)
    ]
    stats += [
        (timestamp_string_at(600), link, 1, 1.0)
        for link in links
        if link.startswith("c")
    ]
    stats += [(None, CHAIN[-2] + CHAIN[-1], 500, None)]
    readings = [
        (str(name), 1, "a", "b", t, rng.choice([*links, None]), 0.0, None, 1.0)
        for name in range(40)
        for t in rng.choices(range(3580, 3620), k=6)
    ]
    append_rows(data_dir, "road_links", roads)
    append_rows(data_dir, "trip_demands", demands)
    append_rows(
        data_dir,
        "link_stats",
        [(i, timestamp_at(0), *row) for i, row in enumerate(stats)],
    )
    return append_rows(data_dir, "trajectories", readings * 2)


def query_weighted_edges(data_dir: str, cost_expr: str) -> list[tuple]:
    return query_rows(
        data_dir,
        f"""SELECT link, from_node, to_node, {cost_expr} FROM road_links LEFT JOIN (
            SELECT link, greatest(sum(vspeed * vcount) / sum(vcount), 1) AS observed
            FROM stats WHERE finite_speed >= 0 GROUP BY link
        ) USING (link)""",
    )


def test_fastest_od_times(spark, network):
    speed_exprs = ("free_flow_speed", "coalesce(observed, free_flow_speed)")
    edge_lists = [
        query_weighted_edges(network, f"length / {speed}") for speed in speed_exprs
    ]
    assert_same_rows(
        routing.fastest_od_times(spark, network),
        [
            (
                orig,
                dest,
                *(dijkstra(edges, orig).get(dest, [None])[0] for edges in edge_lists),
            )
            for orig, dest in query_rows(
                network, "SELECT DISTINCT orig, dest FROM trip_demands"
            )
        ],
    )


def test_link_closure_impact(spark, network):
    edges = query_weighted_edges(network, "length")
    demand_sql = """SELECT orig, dest, sum(demand * times.end_t) FROM trip_demands
        WHERE isfinite(demand) AND times.end_t > 0 GROUP BY ALL"""
    trips = query_rows(network, demand_sql)

    def compute_distances(closed_link: str | None) -> np.ndarray:
        open_edges = [edge for edge in edges if edge[0] != closed_link]
        shortest = {
            orig: dijkstra(open_edges, orig) for orig in {trip[0] for trip in trips}
        }
        return np.array(
            [shortest[orig].get(dest, [math.inf])[0] for orig, dest, _ in trips]
        )

    baseline, expected = compute_distances(None), []
    reachable = np.isfinite(baseline)
    vehicles = np.array([trip[2] for trip in trips])[reachable]
    for link, *_ in edges:
        deltas = compute_distances(link)[reachable] - baseline[reachable]
        disconnected = np.isinf(deltas)
        detoured = np.isfinite(deltas) & (deltas > 0.001)
        totals = (
            vehicles[disconnected].sum(),
            vehicles[detoured].sum(),
            vehicles[detoured] @ deltas[detoured],
        )
        expected.append((link, int(disconnected.sum()), *map(float, totals)))
    assert any(row[1] for row in expected) and any(row[3] for row in expected)
    assert_same_rows(closures.link_closure_impact(spark, network), expected)


def test_assign_demand(spark, network):
    edges = query_weighted_edges(network, "length")
    vehicle_counts = Counter()
    pair_counts = Counter()
    demand_sql = """SELECT orig, dest, sum(demand * times.end_t) FROM trip_demands
        WHERE isfinite(demand) AND times.end_t > 0 GROUP BY ALL"""
    for orig, dest, demand in query_rows(network, demand_sql):
        for link in dijkstra(edges, orig).get(dest, [()])[-1]:
            vehicle_counts[link] += demand
            pair_counts[link] += 1
    assert_same_rows(
        routing.assign_demand(spark, network),
        [(link, float(vehicle_counts[link]), pair_counts[link]) for link, *_ in edges],
    )


def test_repair_routes(spark, network):
    edges = query_weighted_edges(network, "length")
    expected = []
    transitions_sql = (
        "SELECT name, exit_t, link, next_link, left_at, joined_at FROM moves"
    )
    for *gap, left_at, joined_at in query_rows(
        network, f"{transitions_sql} WHERE left_at <> joined_at"
    ):
        length, hops, path = dijkstra(edges, left_at).get(joined_at, (None, None, None))
        expected.append((*gap, path and ">".join(path), hops, length))
    assert_same_rows(routing.repair_routes(spark, network), expected)


def test_upstream_catchment(spark, network):
    edges = query_weighted_edges(network, "length")
    target = CHAIN[-2] + CHAIN[-1]
    paths_by_length = dijkstra(
        [(link, head, tail, cost) for link, tail, head, cost in edges], CHAIN[-2]
    )
    paths_by_hops = dijkstra(
        [(link, head, tail, 1) for link, tail, head, _ in edges], CHAIN[-2]
    )
    upstream = [
        (link, target, paths_by_hops[head][1] + 1, paths_by_length[head][0] + length)
        for link, _, head, length in edges
        if head in paths_by_length
    ]
    result_df = routing.upstream_catchment(spark, network)
    assert_same_rows(result_df, [(target, target, 0, 0.0), *upstream])


def test_detours_count_only_fully_observed_trips(spark):
    roads = [
        make_road_link("a", "b", 100.0),
        make_road_link("b", "c", 100.0),
        make_road_link("c", "b", 50.0),
    ]
    roads += [make_road_link("a", "c", 230.0), make_road_link("c", "d", 100.0)]
    routes = {
        "shortest": ["ab", "ab", None, "bc", "cd"],
        "direct": ["ac", "cd"],
        "loop": ["ab", "bc", "cb", "bc", "cd"],
        "silent": ["ab", "cd"],
        "unfinished": ["ab", "bc"],
    }
    readings = [
        (name, 1, "a", "d", 3590 + 5 * step, link, NAN, None, None)
        for name, links in routes.items()
        for step, link in enumerate(links)
    ]
    input_dfs = create_df(spark, "trajectories", readings * 2), create_df(
        spark, "road_links", roads
    )
    assert_same_rows(
        detours.summarize_detours(*input_dfs), [("a", "d", 300.0, 3, 2, 60.0, 150.0)]
    )


def test_congestion_clusters(spark, network):
    congested_sql = """SELECT minute_start, link, length, from_node, to_node
        FROM minute_speeds JOIN road_links USING (link) WHERE speed < free_flow_speed / 2"""
    clusters = []
    for minute, link, length, *endpoints in query_rows(network, congested_sql):
        nodes, members = {(minute, node) for node in endpoints}, {link: length}
        for adjacent in [cluster for cluster in clusters if cluster[0] & nodes]:
            clusters.remove(adjacent)
            nodes, members = nodes | adjacent[0], members | adjacent[1]
        clusters.append((nodes, members))
    assert_same_rows(
        structure.congestion_clusters(spark, network),
        [
            (min(nodes)[0], link, min(members), len(members), sum(members.values()))
            for nodes, members in clusters
            for link in members
        ],
    )


def test_link_importance_matches_pagerank(spark, network):
    link_index = {
        link: i for i, (link, *_) in enumerate(query_weighted_edges(network, "1"))
    }
    transitions = np.zeros((len(link_index), len(link_index)))
    for link, next_link in query_rows(network, "SELECT link, next_link FROM moves"):
        transitions[link_index[next_link], link_index[link]] += 1
    damped_probs = 0.85 * transitions / np.maximum(transitions.sum(axis=0), 1)
    ranks = np.linalg.solve(
        np.eye(len(link_index)) - damped_probs, np.ones(len(link_index))
    )
    actual = collect_rows(structure.link_importance(spark, network))
    assert len(actual) == len(link_index) and math.isclose(
        sum(row[2] for row in actual), 1
    )
    for link, moves_in, score in actual:
        assert moves_in == transitions[link_index[link]].sum()
        assert score == pytest.approx(ranks[link_index[link]] / ranks.sum(), rel=1e-3)


def test_estimate_trips_recovers_demand_determined_by_counts(spark):
    roads = [make_road_link(*endpoints) for endpoints in ("ac", "bc", "cd", "de", "df")]
    trips = {"ae": 400, "be": 100, "cf": 50}
    loads = defaultdict(int)
    for pair, path in {"ae": "acde", "be": "bcde", "cf": "cdf"}.items():
        for tail, head in itertools.pairwise(path):
            loads[tail + head] += trips[pair]
    # At 20 m/s a vehicle is sampled five times per link. Planned demand is equal for all OD pairs.
    stats = [
        (0, timestamp_at(0), timestamp_string_at(0), link, 5 * load, 20.0)
        for link, load in loads.items()
    ]
    stats += [
        (0, timestamp_at(0), None, "ac", 9, NAN),
        (0, timestamp_at(0), None, None, 9, 20.0),
    ]
    demands = [(*pair, (0, 60), 1.0) for pair in (*trips, "ea", "aa")]
    estimates_df = demand_estimation.estimate_trips(
        create_df(spark, "link_stats", stats),
        create_df(spark, "road_links", roads),
        create_df(spark, "trip_demands", demands),
    )
    actual = {
        orig + dest: estimate for orig, dest, estimate, *_ in collect_rows(estimates_df)
    }
    assert actual.pop("ea") is None
    assert actual == pytest.approx(trips, rel=0.02)


@pytest.mark.parametrize("broadcast_links", [3, 2])
def test_fit_converges_to_stable_optimum_on_inconsistent_counts(spark, broadcast_links):
    paths = {
        "ac": ["ab", "bc"],
        "bd": ["bc", "cd"],
        "ad": ["ab", "bc", "cd"],
        "cd": ["cd"],
    }
    rows = [(*pair, 10.0, path) for pair, path in paths.items()]
    routes_df = create_df(
        spark, "orig STRING, dest STRING, seed DOUBLE, path ARRAY<STRING>", rows
    )
    counts = {"ab": 100.0, "bc": 90.0, "cd": 300.0}
    counts_df = create_df(spark, "link STRING, passages DOUBLE", counts.items())
    fitted_df = demand_estimation.fit_to_counts(
        routes_df, counts_df, max_broadcast_links=broadcast_links
    )

    incidence = np.array(
        [[link in path for path in paths.values()] for link in counts], float
    )
    passages = np.array(list(counts.values()))
    log_factors = np.zeros(len(counts))
    for _ in range(20_000):
        trips = (
            passages.sum()
            / incidence.sum()
            * np.exp(log_factors @ incidence / incidence.sum(axis=0))
        )
        log_factors = (log_factors + np.log(passages / (incidence @ trips))) / (
            1 + demand_estimation.SEED_WEIGHT
        )
    actual = {
        orig + dest: estimate for orig, dest, estimate, _ in collect_rows(fitted_df)
    }
    assert actual == pytest.approx(dict(zip(paths, trips)), rel=0.01)


def test_fit_iterations_do_not_broadcast_on_large_network(spark, monkeypatch, capsys):
    id_col = col("id").cast("string")
    pairs_df = spark.range(6_000).select(id_col.alias("orig"), id_col.alias("dest"))
    routes_df = pairs_df.withColumns({"seed": lit(1.0), "path": array("orig")})
    counts_df = spark.range(6_000).select(
        id_col.alias("link"), lit(3.0).alias("passages")
    )

    def spy_iterate(state, advance, while_any, label):
        def advance_and_explain(df, iteration):
            next_df = advance(df, iteration)
            next_df.collect()
            next_df.explain()
            return next_df

        return workspace.iterate(state, advance_and_explain, while_any, label)

    monkeypatch.setattr(demand_estimation, "iterate", spy_iterate)
    fitted_df = demand_estimation.fit_to_counts(routes_df, counts_df)
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan
    assert [row.trips for row in fitted_df.collect()] == pytest.approx([3.0] * 6_000)


@pytest.mark.parametrize(
    ("links", "pairs"), [(1, 1), (5, 3), (5, 40), (60, 20), (60, 200)]
)
def test_fit_converges_quickly_on_highly_inconsistent_counts(links, pairs):
    seed_weight = demand_estimation.SEED_WEIGHT
    rng = np.random.default_rng(0)
    for _ in range(40):
        incidence = rng.random((links, pairs)) < rng.uniform(0.02, 0.5)
        # The first link is shared by all OD pairs.
        incidence[0] = True
        incidence = incidence[incidence.any(axis=1)].astype(float)
        passages = 10 ** rng.uniform(-2, 4, len(incidence))
        seeds = 10 ** rng.uniform(0, 3, pairs)
        log_factors = updates = np.zeros(len(incidence))
        for step in range(200):
            trips = seeds * np.exp(log_factors @ incidence / incidence.sum(axis=0))
            residuals = (
                np.log(passages / (incidence @ trips)) - seed_weight * log_factors
            )
            step_size, momentum = demand_estimation.compute_step_sizes(step // 10)
            updates = step_size * residuals + momentum * updates
            log_factors = log_factors + updates
        assert np.abs(residuals).max() <= seed_weight * demand_estimation.TOLERANCE


def test_search_stores_paths_only_for_frontier_and_targets(spark, monkeypatch):
    edges = [(a + b, a, b, 1.0) for a, b in itertools.pairwise(CHAIN)]
    nodes_with_paths = []

    def spy_iterate(state, advance, while_any, label):
        def record_and_advance(df, iteration):
            nodes_with_paths.append(
                {row.node for row in df.filter("size(label.path) > 0").collect()}
            )
            return advance(df, iteration)

        return workspace.iterate(state, record_and_advance, while_any, label)

    monkeypatch.setattr(graphs, "iterate", spy_iterate)
    routes_df = graphs.find_shortest_paths(
        create_df(spark, "link STRING, tail STRING, head STRING, cost DOUBLE", edges),
        create_df(
            spark,
            "source STRING, target STRING",
            [(CHAIN[0], CHAIN[3]), (CHAIN[0], CHAIN[12])],
        ),
    )
    links = [edge[0] for edge in edges]
    assert sorted(row.path for row in routes_df.collect()) == [links[:3], links[:12]]
    assert nodes_with_paths == [set(), {CHAIN[3], CHAIN[8]}]


@pytest.mark.parametrize(
    ("approach", "most_labels_per_pair"), [([], 1), ([("X", "Y", 1.0)], 75)]
)
def test_unreachable_target_does_not_trigger_full_graph_traversal(
    spark, monkeypatch, approach, most_labels_per_pair
):
    grid_size, label_counts = 30, []
    cells = list(itertools.product(range(grid_size), repeat=2))
    neighbors = [
        ((x, y), cell)
        for x, y in cells
        for cell in ((x + 1, y), (x, y + 1))
        if max(cell) < grid_size
    ]
    grid_edges = [
        (str(a), str(b), 1.0) for pair in neighbors for a, b in (pair, pair[::-1])
    ]
    reachable_pairs = [
        (str((x, y)), str((x, y + 1 if y == 0 else y - 1))) for x, y in cells
    ]
    pairs = reachable_pairs + [(source, "Y") for source, _ in reachable_pairs]

    def spy_iterate(state, advance, while_any, label):
        def record_and_advance(df, iteration):
            label_counts.append(df.count() if iteration else 0)
            return advance(df, iteration)

        final_df = workspace.iterate(state, record_and_advance, while_any, label)
        label_counts.append(final_df.count())
        return final_df

    monkeypatch.setattr(graphs, "iterate", spy_iterate)
    routes_df = graphs.find_shortest_paths(
        create_df(
            spark, "tail STRING, head STRING, cost DOUBLE", grid_edges + approach
        ),
        create_df(spark, "source STRING, target STRING", pairs),
    )
    assert_same_rows(routes_df, [(*pair, 1.0) for pair in reachable_pairs])
    assert max(label_counts) <= most_labels_per_pair * len(pairs) < len(cells) ** 2 / 5


def test_iterate_keeps_only_last_checkpoint(spark):
    def increment_id(df, _):
        return df.withColumn("id", col("id") + 1)

    label = f"counting-{uuid.uuid4().hex}"
    final_df = workspace.iterate(spark.range(1), increment_id, col("id") < 3, label)
    assert collect_rows(final_df) == [(3,)]
    assert len(glob_paths(spark, f"{workspace.shared_folder(spark)}/{label}-*")) == 1
