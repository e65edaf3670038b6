"""Tests that a group's batch and streaming consumers share offsets at a constant per-batch cost."""

import queue
import re
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from support import (
    append_rows,
    as_messages,
    assert_same_rows,
    create_df,
    delete_last_commit,
    timestamp_at,
    count_jobs_and_input_records,
)

from roadbeat.plans.feed.consuming import (
    consume_topic_resume,
    follow_topic,
    hand_over_consumer_group,
)
from roadbeat.sources import topics
from roadbeat.sources.offsets import (
    OffsetRange,
    at_or_after,
    before,
    collect_offset_ranges,
    lookup_partition_offset,
    offset_ranges_from_rows,
)
from roadbeat.sources.progress import ProgressLog
from roadbeat.sources.topics import FolderTopic, KafkaTopic
from roadbeat.streaming.batches import drain_and_stop
from roadbeat.streaming.compaction import CompactionPolicy
from roadbeat.streaming.groups import ConsumerGroup


@pytest.fixture
def send(tmp_path):
    """Return a function that appends a file of messages with the given offsets to the topic."""
    return lambda offsets: append_rows(
        tmp_path, "position_messages", as_messages(map(str, offsets), offsets[0])
    )


@pytest.fixture
def new_group(spark, tmp_path):
    """Return a factory for fresh ``ConsumerGroup`` instances, simulating separate processes."""
    topic = FolderTopic(f"{tmp_path}/position_messages.parquet", files_per_batch=1)
    return lambda name="readers": ConsumerGroup(
        spark, topic, name, f"{tmp_path}/groups"
    )


def collect_offsets(messages_df) -> list[int]:
    return sorted(row.msg_offset for row in messages_df.collect())


def test_jobs_in_same_group_resume_from_committed_offsets(
    spark, awkward_data, tmp_path
):
    def run(job, **options):
        return job(spark, awkward_data, str(tmp_path), **options)

    consumed_count = run(follow_topic).count()
    assert consumed_count and run(consume_topic_resume).count() == 0
    turn_totals_df = (
        run(hand_over_consumer_group).groupBy("turn").sum("messages", "received_so_far")
    )
    assert_same_rows(turn_totals_df, [(turn, 0, consumed_count) for turn in (1, 2, 3)])
    assert run(consume_topic_resume, group="nobody yet").count() > consumed_count


def test_handover_occurs_at_highest_offset_received_by_cutoff(spark, tmp_path):
    arrival_hours = {
        (0, 5): 1,
        (0, 7): 9,
        (0, 8): 2,
        (0, 20): 10,
        (0, 21): 14,
        (1, 3): 15,
    }
    messages = [
        (*partition_offset, timestamp_at(3600 * hour), None)
        for partition_offset, hour in arrival_hours.items()
    ]
    append_rows(tmp_path, "position_messages", messages)
    commits = [("my-group", 0, 6, timestamp_at(0)), ("my-group", 1, 9, timestamp_at(0))]
    data_dir = append_rows(tmp_path, "consumer_commits", commits)
    out_dir = f"{tmp_path}/out"
    expected = [(0, 1, 2, 7, 9, 2), (0, 2, 1, 20, 21, 3), (0, 3, 1, 21, 22, 4)]
    expected += [(1, 1, 0, None, 3, 0), (1, 2, 0, None, 3, 0), (1, 3, 1, 3, 4, 1)]
    assert_same_rows(hand_over_consumer_group(spark, data_dir, out_dir), expected)
    assert collect_offsets(follow_topic(spark, data_dir, out_dir)) == [3, 7, 8, 20, 21]


def test_reports_running_total_across_handovers_and_restarts(send, new_group):
    totals = queue.Queue()
    send(range(10))
    assert collect_offsets(new_group().consume(ends={0: 3})) == [0, 1, 2]
    drain_and_stop(new_group().follow(ends={0: 5}, report=totals.put))
    drain_and_stop(new_group().follow(report=totals.put))
    send(range(20, 22))
    drain_and_stop(new_group().follow(report=totals.put))
    assert [totals.get(timeout=30) for _ in range(3)] == [5, 10, 12]
    assert collect_offsets(new_group().delivered()) == [*range(10), 20, 21]
    assert new_group("others").position().total == 0


@pytest.mark.parametrize(
    "recover", [ConsumerGroup.consume, lambda group: drain_and_stop(group.follow())]
)
def test_crash_before_commit_does_not_duplicate_messages(send, new_group, recover):
    def fail_on_second_batch(messages_df):
        if 3 in collect_offsets(messages_df):
            raise OSError("The consumer has died.")

    send(range(3))
    drain_and_stop(new_group().follow())
    send(range(3, 6))
    with pytest.raises(StreamingQueryException, match="has died"):
        drain_and_stop(new_group().follow(on_delivery=fail_on_second_batch))
    assert collect_offsets(new_group().delivered()) == [0, 1, 2]
    recover(new_group())
    assert collect_offsets(new_group().delivered()) == list(range(6))
    assert new_group().position().total == 6


def test_skips_batch_replayed_after_commit(send, new_group, tmp_path):
    send(range(3))
    drain_and_stop(new_group().follow())
    delete_last_commit(*tmp_path.glob("groups/*/streams/*"))
    drain_and_stop(new_group().follow())
    assert collect_offsets(new_group().delivered()) == [0, 1, 2]


def test_stream_fails_after_another_consumer_commits(send, new_group):
    send(range(3))
    query = new_group().follow(interval=0.1)
    query.processAllAvailable()
    new_group().seek({0: 2})
    send(range(3, 4))
    with pytest.raises(StreamingQueryException, match="taken over"):
        drain_and_stop(query)
    assert collect_offsets(new_group().consume()) == [2, 3]


def test_batch_cost_does_not_grow_with_history(spark, send, new_group, tmp_path):
    def measure_batch_cost(offset):
        send([offset])
        return count_jobs_and_input_records(
            spark, lambda: drain_and_stop(new_group().follow())
        )

    baseline_cost = measure_batch_cost(0)
    for offset in range(1, 12):
        send([offset])
    with new_group().compactor(CompactionPolicy(every=4, grace_seconds=0)) as compactor:
        drain_and_stop(new_group().follow(compactor=compactor))
    assert measure_batch_cost(12) == baseline_cost
    assert len(list(tmp_path.glob("groups/*/commits/*.json"))) == 2
    assert len(list(tmp_path.glob("groups/*/messages/**/*.parquet"))) == 3
    assert collect_offsets(new_group().delivered()) == list(range(13))


def test_restoring_start_offsets_scans_no_messages(spark, send, new_group):
    send(range(100))
    commits_df = create_df(
        spark, "consumer_commits", [("readers", 0, 90, timestamp_at(0))]
    )
    new_group().adopt(commits_df)
    assert count_jobs_and_input_records(
        spark, lambda: (new_group().adopt(commits_df), new_group().unread())
    ) == (0, 0)
    assert collect_offsets(new_group().consume()) == list(range(90, 100))
    assert count_jobs_and_input_records(spark, new_group().consume)[1] == 0


def test_published_topic_reads_offsets_from_parquet_footers(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for count in (3000, 0, 600):
        topic.publish(
            spark.range(count, numPartitions=3).selectExpr("id::STRING::BINARY value")
        )
    expected = collect_offset_ranges(offset_ranges_from_rows(topic.read(spark)))
    # Zero out everything except the footers so that any attempt to read rows fails.
    for file in tmp_path.rglob("*.parquet"):
        content = file.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(content), b"\0"))
        file.with_name(f".{file.name}.crc").unlink()
    assert topic.spans(spark) == expected and expected[2].messages == 1200

    group = ConsumerGroup(spark, topic, "readers", f"{tmp_path}/groups")
    commits = [
        ("readers", 0, 17, timestamp_at(0)),
        ("readers", 1, 2**50, timestamp_at(0)),
    ]
    group.adopt(create_df(spark, "consumer_commits", commits))
    assert group.position().offsets == {0: 17, 1: 0, 2: 0}


def test_kafka_topic_fetches_offsets_from_broker(spark, monkeypatch):
    calls = []
    client = SimpleNamespace(
        partitionsFor=lambda name: [
            SimpleNamespace(partition=lambda n=n: n) for n in (1, 0)
        ],
        beginningOffsets=lambda partitions: {tp: 10 * tp[1] for tp in partitions},
        endOffsets=lambda partitions: {
            tp: 10 * tp[1] + len(tp[0]) for tp in partitions
        },
        close=lambda: calls.append("closed"),
    )
    fake_classes = {
        "KafkaConsumer": lambda config: calls.append(config) or client,
        "TopicPartition": tuple_of,
    }
    monkeypatch.setattr(
        topics, "java_class", lambda _, name: fake_classes[name.rpartition(".")[2]]
    )
    assert KafkaTopic("a:9092", "moves").spans(spark) == {
        0: OffsetRange(0, 5),
        1: OffsetRange(10, 15),
    }
    assert calls[0]["bootstrap.servers"] == "a:9092" and calls[1:] == ["closed"]


def tuple_of(*values):
    return values


def test_offset_filters_are_exact_for_many_partitions(spark):
    messages_df = spark.range(30_000).selectExpr(
        "id % 300 msg_partition", "id DIV 300 msg_offset"
    )
    offsets = {partition: partition % 90 for partition in range(299)}
    assert messages_df.filter(before(offsets)).count() == sum(offsets.values())
    assert messages_df.filter(at_or_after(offsets)).count() == 30_000 - sum(
        offsets.values()
    )
    assert messages_df.filter(before({})).count() == 0


@pytest.mark.parametrize("rest", [b"", b'{"numb'])
def test_progress_log_falls_back_to_previous_record_after_partial_write(
    spark, tmp_path, rest
):
    log = ProgressLog(spark, str(tmp_path))
    assert log.latest() is None
    for number in range(5):
        log.add({"number": number})
    (tmp_path / "0.json").write_bytes(rest)
    assert log.latest() == {"number": 3}


def test_offset_lookup_supports_arbitrary_partition_ids(spark):
    offsets = {0: 7, 4: 2**40, -4: -1, 2**35: 0}
    partition_rows = [(partition,) for partition in (*offsets, 8, 1, None)]
    messages_df = spark.createDataFrame(partition_rows, "msg_partition BIGINT")
    actual = messages_df.select(
        "msg_partition", lookup_partition_offset(offsets), lookup_partition_offset({})
    ).collect()
    assert actual == [
        (partition, offsets.get(partition), None) for (partition,) in partition_rows
    ]


def test_offset_filters_on_many_partitions_are_pushed_down_and_fit_jit_limit(
    spark, tmp_path, capsys
):
    messages_df = spark.range(1_200).selectExpr(
        "id % 120 AS msg_partition", "id AS msg_offset"
    )
    messages_df.write.parquet(f"{tmp_path}/topic")
    starts, ends = (
        {partition: base + partition for partition in range(120)} for base in (120, 600)
    )
    unread_df = spark.read.parquet(f"{tmp_path}/topic").filter(
        at_or_after(starts) & before(ends)
    )
    unread_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, method_sizes)) <= 8_000
    unread_df.explain("formatted")
    assert "GreaterThanOrEqual(msg_offset,120)" in capsys.readouterr().out
    assert sorted(row.msg_offset for row in unread_df.collect()) == list(
        range(120, 600)
    )
