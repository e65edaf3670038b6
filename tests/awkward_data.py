"""A small synthetic dataset with a high rate of edge cases.

Traffic crosses hour and day boundaries and tick 0, and time gaps fall on the thresholds that jobs
use. The data is skewed: one vehicle and one link each account for about a third of the rows. All
numbers are multiples of 0.25, so floating-point sums are exact.
"""

import json
import random
from collections.abc import Iterator
from pathlib import Path

from support import (
    INF,
    NAN,
    append_rows,
    timestamp_at,
    make_road_link,
    timestamp_string_at,
)

from roadbeat.schemas import POSITION_FIELDS, WAITING_LINK

ROADS = [
    make_road_link("A", "B", 500.0, signal_group=0),
    make_road_link("B", "C", 250.0),
    make_road_link("C", "A", 750.0),
    make_road_link("C", "B", 250.0, signal_group=1),
    make_road_link("B", "D", 100.0),
    make_road_link("D", "A", 400.0),
    make_road_link("E", "F", 300.0),
]
NODES = [
    (node, float(index), float(index * index), [20, 25] if node == "B" else None)
    for index, node in enumerate("ABCDEF")
]

_GAP_SECONDS = [5] * 60 + [1, 4, 6, 10, 10, 11, 15, 16, 30, 31, 60, 61, 119, 120, 121]
_EDGE_CASE_NUMBERS = [None, NAN, INF, -1.0, 900.0]
_EDGE_CASE_LINKS = [None, "", "ab", " AB", "nowhere"]
_EDGE_CASE_TIMES = [
    None,
    "",
    "31/02/2024 10:00:00",
    "2024-01-31T23:00:00",
    "1/2/2024 0:0:5",
]


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: list
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.03 else value


def _generate_trajectory(
    rng: random.Random, name: str, t: int, n_readings: int
) -> Iterator[tuple]:
    link, x, speed = ROADS[0], 0.0, 10.0
    trip = (name, rng.choice([1, 5]), "A", rng.choice(["B", "C", "D", None]))
    for _ in range(rng.choice([0, 1, 4])):
        yield (*trip, t, WAITING_LINK, 0.0, None, 0.0)
        t += 5
    for _ in range(n_readings):
        if rng.random() < (0.04 if speed < 1 else 0.3):
            speed = rng.choice([0.0, 0.0, 0.75, 1.0, 4.75, 10.0, 20.0, 22.5])
        x += 5 * speed
        if x > link[3]:
            outgoing = [road for road in ROADS if road[1] == link[2]]
            link, x = (
                rng.choice(outgoing if outgoing and rng.random() < 0.8 else ROADS),
                0.0,
            )
        measurements = [
            _maybe_inject_edge_case(rng, value, _EDGE_CASE_NUMBERS)
            for value in (x, speed * 2 - 0.25, speed)
        ]
        row = (
            *trip,
            t,
            _maybe_inject_edge_case(rng, link[0], _EDGE_CASE_LINKS),
            *measurements,
        )
        yield row
        if rng.random() < 0.06:
            yield rng.choice([row, row, (*row[:5], "BC", *row[6:]), (*row[:8], 3.0)])
        t += rng.choice(_GAP_SECONDS)
        t -= t % 5 if rng.random() < 0.3 and t % 5 < t - row[4] else 0


def trajectories() -> list[tuple]:
    rng = random.Random(1)
    rows = list(_generate_trajectory(rng, "taxi", -300, 1000))
    for index in range(40):
        start = rng.choice([-100, 250, 2700, 3300, 3450, 6900]) + 5 * rng.randrange(20)
        name = rng.choice(["{}", " {}", 'a,"{}"', "車{}"]).format(index)
        rows += _generate_trajectory(rng, name, start, 45)
    rng.shuffle(rows)
    return rows


def raw_positions() -> list[tuple]:
    rng = random.Random(2)
    return [
        (
            doc_id,
            timestamp_at(t + rng.choice([0, 1, 60, 61, 4000])),
            _maybe_inject_edge_case(rng, name, [None, ""]),
        )
        + (
            orig,
            dest,
            _maybe_inject_edge_case(rng, timestamp_string_at(t), _EDGE_CASE_TIMES),
            link,
            x,
            s,
            v,
        )
        for doc_id, (name, _, orig, dest, t, link, x, s, v) in enumerate(trajectories())
    ]


def position_messages() -> list[tuple]:
    rng = random.Random(3)
    # Synthetic examples of the malformed payloads a producer can send.
    malformed = [
        None,
        b"",
        b"\xff{}",
        b"[1]",
        b"7",
        b'{"name": "cut',
        b'{"speed": "12.5"}',
    ]
    rows = []
    for doc_id, stored_at, *values in raw_positions():
        sanitized = (None if value == INF else value for value in values)
        payload = json.dumps(
            dict(zip(POSITION_FIELDS, sanitized, strict=True))
        ).encode()
        partition = rng.choice([0, 0, 1, 7])
        offset = doc_id * 997 + 2**32 - 10**6
        rows.append(
            (
                partition,
                offset,
                stored_at,
                _maybe_inject_edge_case(rng, payload, malformed),
            )
        )
    return rows


def consumer_commits() -> list[tuple]:
    rng = random.Random(4)
    offsets = [offset for _, offset, *_ in position_messages()[::50]] + [
        0,
        2**32,
        2**40,
    ]
    return [
        (
            group,
            rng.choice([0, 1, 7, 9]),
            rng.choice(offsets),
            timestamp_at(rng.randrange(3)),
        )
        for group in rng.choices(["my-group", "My-Group", *map(str, range(12))], k=60)
    ]


def link_stats() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for link, *_ in [*ROADS[:5], ROADS[0]]:
        for second in (-90_000, 2_700, 6_900):
            speed = 15.0
            for _ in range(150):
                speed = (
                    rng.choice([2.0, 9.75, 10.0, 18.0])
                    if rng.random() < 0.08
                    else speed
                )
                time = _maybe_inject_edge_case(
                    rng, timestamp_string_at(second), _EDGE_CASE_TIMES
                )
                vspeed = _maybe_inject_edge_case(
                    rng, speed + rng.randrange(3) / 4, _EDGE_CASE_NUMBERS
                )
                values = (
                    time,
                    _maybe_inject_edge_case(rng, link, _EDGE_CASE_LINKS),
                    rng.randint(1, 6),
                    vspeed,
                )
                rows.append((len(rows), timestamp_at(second), *values))
                second += rng.choice([0, 0, *_GAP_SECONDS])
    return rows


def trip_demands() -> list[tuple]:
    rng = random.Random(6)
    bounds = [None, -50, 0, 299, 300, 301, 1000, 3600, 4000]
    return [
        (
            *rng.choices("ABCDEF", k=2),
            tuple(rng.choices(bounds, k=2)),
            rng.choice([0.25, 2.0]),
        )
        for _ in range(80)
    ] + [
        ("A", "C", None, 1.0),
        *(("A", "D", (0, 60), rate) for rate in [0.0, *_EDGE_CASE_NUMBERS]),
    ]


def report_requests() -> list[tuple]:
    rng = random.Random(7)
    bounds = [
        timestamp_string_at(second)
        for second in (-90_000, 0, 2_700, 3_599, 3_600, 4_096, 10**7)
    ]
    bounds += ["01/01/0001 00:00:00", "31/12/9999 23:59:59", *_EDGE_CASE_TIMES]
    return [(request_id, *rng.choices(bounds, k=2)) for request_id in range(120)]


def write_edge_case_dataset(folder: Path) -> str:
    """Write every table except the CSV lines and return the dataset path."""
    append_rows(folder, "road_links", ROADS)
    append_rows(folder, "road_nodes", NODES)
    for generate in (
        trajectories,
        raw_positions,
        position_messages,
        consumer_commits,
        link_stats,
    ):
        rows = generate()
        append_rows(folder, generate.__name__, rows[::2])
        append_rows(folder, generate.__name__, rows[1::2])
    append_rows(folder, "trip_demands", trip_demands())
    return append_rows(folder, "report_requests", report_requests())
