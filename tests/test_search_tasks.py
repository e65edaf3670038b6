"""Test that route search adds partitions, keeping task size bounded as the label count grows."""

import itertools

from pyspark.sql.functions import spark_partition_id
from support import assert_same_rows, create_df

from roadbeat import workspace
from roadbeat.operators import graphs, partitions


def test_detour_labels_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2_000, raising=False)
    edges, cases, max_partition_sizes = [], [], []
    for district in range(100):
        nodes = [f"{district}/{i}" for i in range(12)]
        edges += [(a + b, a, b, 1.0) for a, b in itertools.pairwise(nodes)]
        edges.append((f"short cut {district}", nodes[0], nodes[-1], 1.0))
        cases.append((nodes[0], nodes[-1], f"short cut {district}"))

    def spy_iterate(state, advance, while_any, label):
        def advance_and_record(df, iteration):
            labels_df = advance(df, iteration)
            sizes_df = (
                labels_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
            max_partition_sizes.append(max(size for _, size in sizes_df.collect()))
            return labels_df

        return workspace.iterate(state, advance_and_record, while_any, label)

    monkeypatch.setattr(graphs, "iterate", spy_iterate)
    result_df = graphs.find_detour_costs(
        create_df(spark, "link STRING, tail STRING, head STRING, cost DOUBLE", edges),
        create_df(spark, "source STRING, target STRING, closed STRING", cases),
    )
    assert_same_rows(result_df, [(*case, 11.0) for case in cases])
    assert max(max_partition_sizes) <= 500
