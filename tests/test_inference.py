"""Incident detection and signal plan inference match the ground truth."""

import random

import pytest
from support import (
    NAN,
    assert_same_rows,
    create_df,
    measure_max_shuffle_read,
    timestamp_at,
    make_road_link,
    collect_rows,
    query_rows,
    timestamp_string_at,
)

from roadbeat.operators import partitions
from roadbeat.plans.traffic.incidents import detect_incidents, find_incidents
from roadbeat.plans.traffic.signal_timing import infer_signal_plans, infer_signal_timing
from roadbeat.sources.tables import read_tables


def standing(
    name: str, link: str, position: float, seconds: range, spacing=None
) -> list[tuple]:
    return [
        (name, "A", "Z", timestamp_string_at(t), link, position, spacing, 0.0)
        for t in seconds
    ]


def test_distinguishes_incidents_from_signal_queues_and_spillback(spark):
    roads = [
        make_road_link("A", "B"),
        make_road_link("B", "C", 30.0),
        make_road_link("D", "S", signal_group=0),
    ]
    roads += [
        make_road_link("E", "S", signal_group=1),
        make_road_link("F", "G"),
        make_road_link("S", "Z"),
    ]
    readings = [
        # A breakdown spanning the hour boundary, with a gap in its readings and a queue behind it.
        *standing("broken", "FG", 200.0, range(3500, 3600, 5)),
        *standing("broken", "FG", 200.0, range(3660, 3800, 5)) * 2,
        *standing("behind", "FG", 190.0, range(3520, 3805, 5), spacing=10.0),
        # One vehicle waits out a red phase; another stays at the stop line through several greens.
        *standing("at red", "DS", 500.0, range(60, 120, 5)),
        *standing("stalled", "ES", 500.0, range(0, 400, 5)),
        # Spillback from an incident on the short downstream link.
        *standing("crashed", "BC", 10.0, range(0, 300, 5)),
        *standing("held back", "AB", 500.0, range(20, 300, 5), spacing=10.0),
        # The downstream link is congested: its queue moves slowly and keeps spilling back.
        *standing("gridlocked", "AB", 500.0, range(1000, 1200, 5)),
        *standing("creeping", "BC", 5.0, range(1040, 1060, 5), spacing=25.0),
        *standing("creeping too", "BC", 5.0, range(1130, 1150, 5), spacing=25.0),
        # Blocked by a non-reporting vehicle until just before moving off.
        *standing("boxed in", "DS", 230.0, range(1000, 1300, 5), spacing=25.0),
        *standing("boxed in", "DS", 230.0, range(1300, 1305, 5), spacing=80.0),
        # Remains stationary long after the queue ahead has cleared.
        *standing("left behind", "DS", 230.0, range(2000, 2060, 5), spacing=25.0),
        *standing("left behind", "DS", 230.0, range(2060, 2100, 5)),
        # A short stop, and invalid rows with a null name, null link or NaN position.
        *standing("halted", "SZ", 100.0, range(0, 30, 5)),
        *standing(None, "SZ", 300.0, range(0, 300, 5)),
        *standing("lost", None, 300.0, range(0, 300, 5)),
        *standing("blind", "SZ", NAN, range(0, 300, 5)),
    ]
    incidents_df = find_incidents(
        create_df(
            spark,
            "raw_positions",
            [(n, timestamp_at(0), *row) for n, row in enumerate(readings)],
        ),
        create_df(spark, "road_links", roads),
        create_df(spark, "road_nodes", [("S", 0.0, 0.0, [60, 60])]),
    )
    assert_same_rows(
        incidents_df,
        [
            (
                "FG",
                timestamp_at(3500),
                timestamp_at(3795),
                295,
                200.0,
                "broken",
                "free_road_ahead",
                2,
            ),
            (
                "BC",
                timestamp_at(0),
                timestamp_at(295),
                295,
                10.0,
                "crashed",
                "free_road_ahead",
                1,
            ),
            (
                "DS",
                timestamp_at(2000),
                timestamp_at(2095),
                95,
                230.0,
                "left behind",
                "free_road_ahead",
                1,
            ),
            (
                "ES",
                timestamp_at(0),
                timestamp_at(395),
                395,
                500.0,
                "stalled",
                "way_was_clear",
                1,
            ),
        ],
    )


def test_incidents_in_recorded_traffic_match_stationary_readings(spark, data):
    stationary = set(
        query_rows(data, "SELECT name, link, event_time FROM raw WHERE speed < 1")
    )
    incidents = collect_rows(detect_incidents(spark, data))
    assert incidents
    for link, start, end, seconds, _, name, *_ in incidents:
        assert seconds >= 45 and {(name, link, start), (name, link, end)} <= stationary


def test_detects_injected_breakdowns_but_not_queued_vehicles(spark, data):
    """Inject a mid-link breakdown, with vehicles queued behind it, on uncongested links."""
    raw_df, roads_df, nodes_df = read_tables(
        spark, data, "raw_positions", "road_links", "road_nodes"
    )
    candidate_links = query_rows(
        data,
        """SELECT link, min(event_time), min(length) FROM raw JOIN road_links USING (link)
        WHERE speed > 5 AND length >= 200 AND year(event_time) = 2024
        GROUP BY link ORDER BY link""",
    )
    rng, injected, rows = random.Random(0), set(), []
    for link, first_seen, length in rng.sample(candidate_links, 40):
        start = int((first_seen - timestamp_at(0)).total_seconds())
        position = rng.uniform(0.4, 0.8) * length
        end = start + rng.randrange(60, 400, 5)
        injected.add(f"broken {link}")
        spacing = rng.choice([None, 90.0])
        breakdown_rows = standing(
            f"broken {link}", link, position, range(start, end, 5), spacing
        )
        rows += [row for row in breakdown_rows if rng.random() > 0.1]
        for queue_index in range(1, rng.randrange(4)):
            queued_ticks = range(start + 10 * queue_index, end + 5 * queue_index, 5)
            rows += standing(
                f"behind {link} {queue_index}",
                link,
                position - 10 * queue_index,
                queued_ticks,
                10.0,
            )
    injected_df = create_df(
        spark,
        "raw_positions",
        [(-n, timestamp_at(0), *row) for n, row in enumerate(rows)],
    )

    baseline = {
        row[5] for row in collect_rows(find_incidents(raw_df, roads_df, nodes_df))
    }
    detected = {
        row[5]
        for row in collect_rows(
            find_incidents(raw_df.union(injected_df), roads_df, nodes_df)
        )
    } - baseline
    assert len(detected & injected) >= 0.9 * len(injected)
    assert len(detected & injected) >= 0.9 * len(detected)


def infer_junction_plans(spark, is_first_group_green, ticks):
    """Infer signal plans for a junction where a vehicle reaches each of two stop lines per tick."""
    roads = [
        make_road_link("A", "S", signal_group=0),
        make_road_link("B", "S", signal_group=1),
        make_road_link("S", "Z"),
    ]
    rows = [("odd", 1, "A", "Z", 3, None, NAN, None, None)]
    for t in ticks:
        first_group_green = is_first_group_green(t)
        for link, has_green in {
            "AS": first_group_green,
            "BS": not first_group_green,
        }.items():
            vehicle = (f"{link}{t}", 1, link[0], "Z")
            next_position = ("SZ", 20.0) if has_green else (link, 500.0)
            rows += [
                (*vehicle, t, link, 490.0, None, 9.0),
                (*vehicle, t + 5, *next_position, None, 0.0),
            ]
    return infer_signal_plans(
        create_df(spark, "trajectories", rows * 2),
        create_df(spark, "road_links", roads),
    )


def test_infers_signal_plan_with_phase_offset(spark):
    plans_df = infer_junction_plans(
        spark, lambda t: (t - 50) % 70 < 30, range(-70, 700, 5)
    )
    assert_same_rows(
        plans_df.drop("observations"),
        [("S", 0, 70, 50, 30, 1.0, True), ("S", 1, 70, 10, 40, 1.0, True)],
    )


@pytest.mark.parametrize(("cycle", "green"), [(72, 30), (180, 100), (433, 60)])
def test_infers_unusual_cycle_lengths(spark, cycle, green):
    plans_df = infer_junction_plans(
        spark, lambda t: t % cycle < green, range(0, 3600, 5)
    )
    first_plan, second_plan = plans_df.orderBy("signal_group").collect()
    assert (
        first_plan.cycle_seconds == second_plan.cycle_seconds == cycle
        and first_plan.resolved
    )
    assert (
        abs(first_plan.green_seconds - green) < 5
        and abs(second_plan.green_start - green) < 5
    )


def test_aperiodic_signal_is_unresolved(spark):
    rng = random.Random(0)
    plans_df = infer_junction_plans(
        spark, lambda _: rng.random() < 0.5, range(0, 3600, 5)
    )
    assert collect_rows(plans_df.select("resolved")) == [(False,), (False,)]


def test_inferred_plans_match_held_out_signal_times(spark, data):
    phases = dict(query_rows(data, "SELECT node, signal_times FROM road_nodes"))
    exact_matches = [
        (cycle, start, green)
        == (sum(phases[node]), sum(phases[node][:group]), phases[node][group])
        for node, group, cycle, start, green, observations, *_ in collect_rows(
            infer_signal_timing(spark, data)
        )
        if observations >= 60
    ]
    assert len(exact_matches) >= 20 and sum(exact_matches) >= 0.85 * len(exact_matches)


def test_signal_inference_shuffle_read_per_task_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2_000, raising=False)
    nodes = [f"S{i}" for i in range(20)]
    ticks = range(0, 300, 5)
    roads = []
    rows = []
    for node in nodes:
        roads += [make_road_link("A", node, signal_group=0), make_road_link(node, "Z")]
        for t in ticks:
            vehicle = (f"{node} {t}", 1, "A", "Z")
            next_position = (f"{node}Z", 20.0) if t % 60 < 30 else (f"A{node}", 500.0)
            rows += [
                (*vehicle, t, f"A{node}", 490.0, None, 9.0),
                (*vehicle, t + 5, *next_position, None, 0),
            ]
    tables = (
        create_df(spark, "trajectories", rows),
        create_df(spark, "road_links", roads),
    )
    plans = []
    max_shuffle_rows = measure_max_shuffle_read(
        spark, lambda: plans.extend(collect_rows(infer_signal_plans(*tables)))
    )
    assert max_shuffle_rows <= len(nodes) * len(ticks)
    assert_same_rows(
        plans, [(node, 0, 60, 0, 30, len(ticks), 1.0, True) for node in nodes]
    )
