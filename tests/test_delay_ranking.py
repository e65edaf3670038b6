"""Tests that the delay ranking and total delay are computed in a single pass over the readings."""

from support import NAN, assert_same_rows, create_df, make_road_link, collect_rows

from roadbeat.plans.traffic.flow import link_delay_ranking, rank_links_by_delay


def ranking(
    spark, trajectories: list[tuple], road_links: list[tuple], places: int = 100
) -> list[tuple]:
    input_dfs = create_df(spark, "trajectories", trajectories), create_df(
        spark, "road_links", road_links
    )
    return collect_rows(rank_links_by_delay(*input_dfs, places))


def test_total_and_ranking_do_not_rescan_readings(spark, small_data, capsys):
    link_delay_ranking(spark, small_data).explain()
    assert "free_flow_speed" not in capsys.readouterr().out


def test_total_includes_edge_case_rows_and_unranked_links(spark):
    # Synthetic data: exact duplicates, near-duplicates, nulls and a duplicated road link.
    trajectories = [
        *(("x", 1, "A", "B", 0, "AB", x, NAN, 10.0) for x in (0.0, 0.0, -0.0, 1.0)),
        ("x", 1, "A", None, 0, "AB", 0.0, NAN, 10.0),
        (None, 1, "A", "B", 0, "AB", None, None, 10.0),
        ("speeding", 1, "A", "B", 0, "AB", 0.0, None, 30.0),
        ("uncounted", None, "A", "B", 0, "DE", 0.0, None, 0.0),
        *(("faulty", 1, "A", "B", 0, "AB", 0.0, None, v) for v in (NAN, None, -1.0)),
        *(("untimely", 1, "A", "B", t, "AB", 0.0, None, 0.0) for t in (3, None)),
        *(
            ("y", 1, "A", "B", 5, link, 0.0, None, 0.0)
            for link in ("BC", "CD", "ab", None)
        ),
    ]
    road_links = [make_road_link(*nodes) for nodes in ("AB", "BC", "BC", "CD", "DE")]
    assert_same_rows(
        ranking(spark, trajectories, road_links, places=2),
        [(1, "AB", 10.0, 2, 0.4, 0.4), (2, "BC", 10.0, 1, 0.4, 0.8)],
    )


def test_empty_trajectories_return_empty_ranking(spark):
    assert ranking(spark, [], [make_road_link("A", "B")]) == []
