"""Fault detection scales by adding tasks, keeping the rows per task bounded."""

from support import (
    assert_same_rows,
    create_df,
    measure_max_shuffle_read,
    make_road_link,
    collect_rows,
)

from roadbeat.operators import partitions
from roadbeat.plans.trips.cleaning import find_faults


def test_shuffle_read_per_task_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1_000, raising=False)
    names = [str(i) for i in range(100)]
    # Synthetic data: every vehicle jumps back to the start of the link at the hour boundary.
    rows = [
        (name, 1, "A", "B", t, "AB", float(t % 200), None, 1.0)
        for name in names
        for t in range(3400, 3800, 5)
    ]
    tables = create_df(spark, "trajectories", rows), create_df(
        spark, "road_links", [make_road_link("A", "B")]
    )
    faults = []
    assert (
        measure_max_shuffle_read(
            spark, lambda: faults.extend(collect_rows(find_faults(*tables)))
        )
        <= 2_000
    )
    assert_same_rows(faults, [(name, 3600, "backwards") for name in names])
