"""Test the physical plan properties that determine whether a job scales to large inputs."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from roadbeat.catalog import get_all_jobs
from roadbeat.operators.link_stats import compute_link_statistics
from roadbeat.operators.partitions import repartition_if_small
from roadbeat.operators.trajectories import join_roads
from roadbeat.plans.feed.snapshots import snapshot_at
from roadbeat.plans.reports.time_range import link_report, build_range_report
from roadbeat.plans.stores.upkeep import compact_link_stats
from roadbeat.plans.traffic.maps import locate_positions
from roadbeat.sources.tables import read_table
from roadbeat.streaming.ingest import messages_to_positions
from roadbeat.workspace import materialize, run_pipeline, shared_folder

# All jobs except those that iterate until convergence.
QUERIES = {
    name: job
    for name, job in get_all_jobs().items()
    if not re.search(r"\.(models|network)\.", job.__module__)
}


def get_query_plan(df, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@contextmanager
def settings(spark, values: dict[str, str]):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def explained_writes(spark, monkeypatch):
    """Print the query plan for every DataFrame write, including streaming micro-batch writes."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget

    def explain_and_write(df):
        df.explain()
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(explain_and_write))


@pytest.mark.usefixtures("explained_writes")
@pytest.mark.parametrize("name", QUERIES)
def test_jobs_avoid_cross_joins_and_python_udfs(spark, small_data, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, small_data), capsys, "simple")
    cross_joins = re.findall("CartesianProduct|BroadcastNestedLoopJoin", plan)
    # consumer_lag needs one cross join to produce a row per consumer group and partition.
    assert len(cross_joins) == (name == "consumer_lag") and "EvalPython" not in plan


def test_traversals_need_at_most_five_shuffles(spark, small_data, capsys):
    plan = get_query_plan(
        QUERIES["link_traversals"](spark, small_data), capsys, "simple"
    )
    assert plan.count("Exchange hashpartitioning") <= 5


def test_snapshot_uses_predicate_pushdown(spark, small_data, capsys):
    plan = get_query_plan(snapshot_at(spark, small_data), capsys)
    assert "EqualTo(t,300)" in plan and "Exchange" not in plan


def test_report_uses_single_scan_with_column_pruning(spark, small_data, capsys):
    plan = get_query_plan(link_report(spark, small_data), capsys, "simple")
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1
        and "stored_at" not in plan
    )


def test_report_prunes_date_partitions(spark, small_data, tmp_path, capsys):
    compact_link_stats(spark, small_data, str(tmp_path))
    stats_df = spark.read.parquet(f"{tmp_path}/stats-compacted")
    plan = get_query_plan(
        build_range_report(stats_df, "1/2/2024 0:00:00", "1/2/2024 1:00:00"), capsys
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2024-02-01", plan)
    assert "GreaterThanOrEqual(event_time" in plan


def test_link_statistics_parse_once_and_shuffle_once(spark, small_data, capsys):
    positions_df = messages_to_positions(
        read_table(spark, small_data, "position_messages")
    )
    plan = get_query_plan(
        compute_link_statistics(positions_df.filter("link <> ''")), capsys, "simple"
    )
    assert (
        plan.count("from_json") == plan.count("Exchange") == 1 and "partial_avg" in plan
    )


def test_small_network_is_broadcast_without_shuffling_positions(spark, data, capsys):
    # The threshold is above the size of the road tables but below Spark's estimate for their join.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = get_query_plan(locate_positions(spark, data), capsys, "simple")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_if_small(partitioned_df) is partitioned_df
    assert (
        repartition_if_small(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_skew_join_splits_hot_link_when_roads_cannot_be_broadcast(spark, capsys):
    skewed_link = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("link")
    positions_df = spark.range(90_000, numPartitions=8).select(
        skewed_link, xxhash64("id").alias("noise")
    )
    roads_df = spark.range(90_000).select(col("id").alias("link"))
    per_link_df = (
        join_roads(positions_df, roads_df)
        .groupBy("link")
        .agg(F.max("noise").alias("noise"))
    )
    result_df = per_link_df.agg(F.min("noise"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        result_df.collect()
    assert "skew=true" in get_query_plan(result_df, capsys, "simple")


def test_nested_pipelines_keep_only_final_output(spark, tmp_path, monkeypatch):
    def run_inner_pipeline(df):
        return run_pipeline(df, [("inner", lambda df: materialize(df, "scratch"))])

    monkeypatch.setattr("roadbeat.workspace.shared_folder", lambda _: str(tmp_path))
    assert run_pipeline(spark.range(3), [("outer", run_inner_pipeline)]).count() == 3
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["outer"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict[str, str]):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
