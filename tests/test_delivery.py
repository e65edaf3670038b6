"""Messages are published, ingested and delivered exactly once, even after failures."""

from dataclasses import dataclass, replace

import pytest
from pyspark.errors import StreamingQueryException
from support import (
    append_rows,
    as_messages,
    assert_same_rows,
    create_df,
    timestamp_at,
    collect_rows,
    query_rows,
    count_jobs_and_input_records,
)

from roadbeat.plans.feed.consuming import consume_topic_resume, follow, follow_topic
from roadbeat.plans.feed.publishing import DEFAULT_START, publish_positions
from roadbeat.plans.stages.publish_stages import topic_publish
from roadbeat.schemas import STATS_STORE_SCHEMA, WAITING_LINK
from roadbeat.sources.stores import ConnectorStore, ParquetStore, open_store
from roadbeat.sources.topics import FolderTopic, KafkaTopic, open_topic
from roadbeat.streaming.batches import drain_and_stop
from roadbeat.streaming.groups import ConsumerGroup
from roadbeat.streaming.ingest import (
    Destination,
    ingest,
    micro_batch_link_stats,
    start_ingest,
    trajectories_to_report,
)
from roadbeat.streaming.replay import (
    build_release_log,
    replay_trajectories,
    start_replay,
)


def positions(count: int, first: int = 0) -> list[tuple]:
    payload = '{{"name": "{}", "time": "1/2/2024 0:00:00", "link": "A", "speed": 4}}'
    return as_messages(
        (payload.format(offset) for offset in range(first, first + count)), first
    )


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    """Return a topic with three files of 25 messages each, read one file per micro-batch."""
    for first_offset in (0, 25, 50):
        append_rows(tmp_path, "position_messages", positions(25, first_offset))
    return FolderTopic(f"{tmp_path}/position_messages.parquet", files_per_batch=1)


def get_stored_counts(spark, dest: Destination) -> tuple[int, int]:
    return (
        dest.raw.read(spark).count(),
        dest.stats.read(spark).groupBy().sum("vcount").first()[0],
    )


@dataclass(frozen=True)
class FailAfterFirstBatchStore(ParquetStore):
    """A store that writes the first batch and raises on every later batch."""

    def append(self, df, batch_id):
        if batch_id:
            raise ConnectionError("The store is down.")
        super().append(df, batch_id)


def test_ingest_is_exactly_once_after_failure_between_writes(spark, topic, tmp_path):
    dest = Destination.under(f"{tmp_path}/out")
    failing_store = FailAfterFirstBatchStore(dest.stats.path, STATS_STORE_SCHEMA)
    with pytest.raises(StreamingQueryException, match="store is down"):
        ingest(spark, topic, replace(dest, stats=failing_store))
    assert spark.read.parquet(dest.raw.path).count() == 50 and get_stored_counts(
        spark, dest
    ) == (25, 25)
    committed_files = {
        file for file in dest.raw.read(spark).inputFiles() if "batch_id=0" in file
    }
    assert get_stored_counts(spark, ingest(spark, topic, dest)) == (75, 75)
    all_files = set(dest.raw.read(spark).inputFiles())
    assert committed_files and committed_files < all_files
    assert set(ingest(spark, topic, dest).raw.read(spark).inputFiles()) == all_files

    with pytest.raises(ValueError, match="new checkpoint"):
        ingest(spark, topic, replace(dest, checkpoint=f"{tmp_path}/another"))


def test_connector_stores_and_preview_receive_every_batch(spark, topic, tmp_path):
    raw, stats = (
        ConnectorStore("json", {"path": f"{tmp_path}/{name}"})
        for name in ("raw", "stats")
    )
    dest = Destination(raw, stats, f"{tmp_path}/checkpoint")
    preview_counts = []
    drain_and_stop(
        start_ingest(
            topic.subscribe(spark),
            dest,
            0.1,
            lambda df: preview_counts.append(df.count()),
        )
    )
    assert preview_counts == [20, 20, 20]
    assert get_stored_counts(spark, dest) == (75, 75)


def test_uri_scheme_selects_connector(spark):
    topic = open_topic("kafka://a:9092,b:9092/moves")
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "topic": "moves",
    }
    expected_options = {
        "subscribe": "moves",
        "startingOffsets": "earliest",
        "minPartitions": "8",
    }
    assert expected_options.items() <= topic.read_options(tasks=8).items()
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    kafka_df = create_df(spark, schema, [(None, b"{}", 3, 7, timestamp_at(0))])
    assert collect_rows(KafkaTopic.as_messages(kafka_df)) == [
        (3, 7, timestamp_at(0), b"{}")
    ]

    assert open_store("mongodb://host:27017/traffic.raw", "") == ConnectorStore(
        "mongodb",
        {
            "connection.uri": "mongodb://host:27017/",
            "database": "traffic",
            "collection": "raw",
        },
    )
    with pytest.raises(ValueError, match="database.collection"):
        open_store("mongodb://host/traffic", "")


def test_micro_batch_stats_are_append_only(spark, tmp_path):
    out_dir = f"{tmp_path}/out"
    micro_batch_link_stats(
        spark, append_rows(tmp_path, "position_messages", positions(5)), out_dir
    )
    data_dir = append_rows(tmp_path, "position_messages", positions(2, first=5))
    assert_same_rows(
        micro_batch_link_stats(spark, data_dir, out_dir).select(
            "batch_start", "vcount"
        ),
        [(timestamp_at(0), 5), (timestamp_at(5), 2)],
    )


def test_partial_interval_is_completed_on_next_run(spark, tmp_path):
    out_dir = f"{tmp_path}/out"
    micro_batch_link_stats(
        spark, append_rows(tmp_path, "position_messages", positions(3)), out_dir
    )
    data_dir = append_rows(tmp_path, "position_messages", positions(4, first=3))
    for _ in range(2):
        stats_df = micro_batch_link_stats(spark, data_dir, out_dir).select(
            "batch_start", "vcount"
        )
        assert_same_rows(stats_df, [(timestamp_at(0), 5), (timestamp_at(5), 2)])


@pytest.mark.parametrize(
    "job", [publish_positions, topic_publish, trajectories_to_report]
)
def test_rerun_with_same_output_dir_is_idempotent(spark, small_data, tmp_path, job):
    first_run_rows = collect_rows(job(spark, small_data, str(tmp_path)))
    assert_same_rows(job(spark, small_data, str(tmp_path)), first_run_rows)


def test_retry_after_failed_ingest_produces_same_report(spark, small_data, tmp_path):
    expected = collect_rows(trajectories_to_report(spark, small_data))
    blocking_file = tmp_path / "end-to-end" / "raw"
    blocking_file.parent.mkdir()
    blocking_file.write_text("A file stands where the store should be.")
    with pytest.raises(StreamingQueryException):
        trajectories_to_report(spark, small_data, str(tmp_path))
    blocking_file.unlink()
    assert_same_rows(trajectories_to_report(spark, small_data, str(tmp_path)), expected)


def test_starting_offsets_are_pushed_down_to_source(spark, topic, tmp_path, capsys):
    group = ConsumerGroup(spark, topic, "readers", f"{tmp_path}/groups")
    group.adopt(
        create_df(spark, "consumer_commits", [("readers", 0, 60, timestamp_at(0))])
    )
    unread_df = group.unread()
    unread_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(msg_offset,60)" in capsys.readouterr().out
        and unread_df.count() == 15
    )
    options = KafkaTopic("a:9092", "moves").read_options(8, {0: 60, 1: 7})
    assert options["startingOffsets"] == '{"moves": {"0": 60, "1": 7}}'


def test_follow_delivers_new_messages_and_resumes_from_checkpoint(
    spark, topic, tmp_path
):
    offsets = []

    def record_offsets(messages):
        offsets.extend(row.msg_offset for row in messages.collect())

    query = follow(spark, topic, record_offsets, f"{tmp_path}/follower", interval=0.1)
    query.processAllAvailable()
    append_rows(tmp_path, "position_messages", positions(2, first=75))
    drain_and_stop(query)
    assert sorted(offsets) == list(range(77))
    append_rows(tmp_path, "position_messages", positions(1, first=77))
    drain_and_stop(
        follow(spark, topic, record_offsets, f"{tmp_path}/follower", interval=0.1)
    )
    assert sorted(offsets) == list(range(78))


def test_follow_topic_starts_at_committed_offset_and_assigns_sequence_numbers(
    spark, tmp_path
):
    append_rows(tmp_path, "consumer_commits", [("my-group", 0, 3, timestamp_at(0))])
    data_dir = append_rows(
        tmp_path, "position_messages", as_messages(["0", "1", "2", "NaN", "x"])
    )
    initial_rows = [(0, 3, 1, True, "NaN"), (0, 4, 2, False, None)]
    assert_same_rows(follow_topic(spark, data_dir, f"{tmp_path}/out"), initial_rows)
    append_rows(
        tmp_path,
        "position_messages",
        [(0, 9, timestamp_at(9), b"{}"), (1, 0, timestamp_at(9), None)],
    )
    new_rows = [(0, 9, 3, True, "{}"), (1, 0, 1, False, None)]
    assert_same_rows(
        follow_topic(spark, data_dir, f"{tmp_path}/out"), initial_rows + new_rows
    )


def test_consumer_group_receives_only_unread_messages(spark, tmp_path):
    far_future = timestamp_at(10**9)
    commits = [("my-group", 0, 9, timestamp_at(0)), ("my-group", 0, 3, far_future)]
    append_rows(tmp_path, "consumer_commits", [*commits, ("other", 0, 4, far_future)])
    data_dir = append_rows(tmp_path, "position_messages", positions(5))

    def consume_offsets() -> list[int]:
        messages_df = consume_topic_resume(spark, data_dir, f"{tmp_path}/out")
        return sorted(
            offset for (offset,) in collect_rows(messages_df.select("msg_offset"))
        )

    assert consume_offsets() == [3, 4]
    assert consume_offsets() == []
    append_rows(tmp_path, "position_messages", positions(1, first=8))
    assert consume_offsets() == [8]


def test_replay_publishes_every_tick_in_order(spark, small_data):
    log_rows = sorted(collect_rows(replay_trajectories(spark, small_data)))
    assert_same_rows(
        [row[:-1] for row in log_rows],
        query_rows(
            small_data,
            """SELECT tick, strftime(event_time, '%d/%m/%Y %H:%M:%S'), count(*),
                count(DISTINCT name), (sum(count(*)) OVER (ORDER BY tick))::BIGINT
            FROM published GROUP BY tick, event_time""",
        ),
    )
    batch_numbers = [row[-1] for row in log_rows]
    assert batch_numbers == sorted(batch_numbers) and len(set(batch_numbers)) > 1


def test_replay_publishes_nothing_when_all_vehicles_are_waiting(spark, tmp_path):
    waiting_rows = [("x", 1, "A", "B", 0, WAITING_LINK, 0.0, None, 0.0)]
    assert replay_trajectories(
        spark, append_rows(tmp_path, "trajectories", waiting_rows)
    ).isEmpty()


def test_output_dir_is_reusable_after_empty_replay(spark, tmp_path):
    data_dir = append_rows(tmp_path, "trajectories", [])
    out_dir = f"{tmp_path}/out"
    assert replay_trajectories(spark, data_dir, out_dir).isEmpty()
    append_rows(tmp_path, "trajectories", [("x", 1, "A", "B", 5, "AB", 0.0, None, 1.0)])
    log_df = replay_trajectories(spark, data_dir, out_dir)
    assert_same_rows(log_df.select("tick", "messages"), [(5, 1)])


def test_replay_scans_trajectories_once(spark, tmp_path):
    ticks = range(0, 3600, 5)
    rows = [
        (name, 1, "A", "B", t, "AB", 0.0, None, 1.0) for name in "xy" for t in ticks
    ]
    data_dir = append_rows(tmp_path, "trajectories", rows)
    _, records_read = count_jobs_and_input_records(
        spark, lambda: replay_trajectories(spark, data_dir)
    )
    # Allow for the trajectories, their staged messages, one settings row and four clock rows.
    assert records_read <= 2 * len(rows) + 1 + 4


def test_replay_batch_boundaries_are_based_on_published_ticks(spark, tmp_path):
    # Synthetic data: a short run with a gap, nulls, a duplicate and rows that are filtered out.
    published = [("x", 95, "AB"), ("x", 100, None), ("x", 100, None), (None, 145, "AB")]
    published += [("x", 245, "AB"), ("x", 290, "")]
    excluded = [
        ("x", 0, WAITING_LINK),
        *(("x", t, "AB") for t in (None, -5, 3001, 3600)),
    ]
    rows = [
        (name, 1, "A", None, t, link, None, None, 1.0)
        for name, t, link in published + excluded
    ]
    assert_same_rows(
        replay_trajectories(spark, append_rows(tmp_path, "trajectories", rows)).drop(
            "time"
        ),
        [
            (95, 1, 1, 1, 0),
            (100, 2, 1, 3, 1),
            (145, 1, 0, 4, 1),
            (245, 1, 1, 5, 2),
            (290, 1, 1, 6, 3),
        ],
    )


@dataclass(frozen=True)
class FailBeforeAckTopic(FolderTopic):
    """A topic that writes the second batch but raises before acknowledging it."""

    def publish(self, messages, label=None):
        super().publish(messages, label)
        if self.read(messages.sparkSession).count() > 2:
            raise ConnectionError("The confirmation got lost.")


def test_interrupted_replay_resumes_without_duplicates(spark, tmp_path):
    rows = [
        (name, 1, "A", "B", t, "AB", 0.0, None, 1.0)
        for name in "xy"
        for t in (0, 5, 15)
    ]
    df = create_df(spark, "trajectories", rows)
    path = f"{tmp_path}/topic"
    state_dir = str(tmp_path)
    with pytest.raises(StreamingQueryException, match="confirmation"):
        drain_and_stop(
            start_replay(
                df, FailBeforeAckTopic(path), state_dir, DEFAULT_START, interval=0.1
            )
        )
    drain_and_stop(
        start_replay(df, FolderTopic(path), state_dir, DEFAULT_START, interval=None)
    )
    log_df = build_release_log(FolderTopic(path).read(spark), DEFAULT_START)
    assert_same_rows(
        log_df.select("tick", "messages", "batch_no"),
        [(0, 2, 0), (5, 2, 1), (15, 2, 2)],
    )
    with pytest.raises(ValueError, match="was begun with"):
        start_replay(
            df, FolderTopic(path), state_dir, "5/2/2024 10:00:00", interval=None
        )


def test_replay_with_fixed_batch_count_resumes_with_same_batches(spark, tmp_path):
    rows = [("x", 1, "A", "B", t, "AB", 0.0, None, 1.0) for t in range(0, 30, 5)]
    df = create_df(spark, "trajectories", rows)
    path = f"{tmp_path}/topic"

    def run_replay(topic: FolderTopic, num_batches: int) -> None:
        options = {"batches": num_batches, "interval": None}
        drain_and_stop(start_replay(df, topic, str(tmp_path), DEFAULT_START, **options))

    with pytest.raises(StreamingQueryException, match="confirmation"):
        run_replay(FailBeforeAckTopic(path), 3)
    run_replay(FolderTopic(path), 3)
    log_df = build_release_log(FolderTopic(path).read(spark), DEFAULT_START)
    expected = [(t, 1, t // 10) for t in range(0, 30, 5)]
    assert_same_rows(log_df.select("tick", "messages", "batch_no"), expected)
    with pytest.raises(ValueError, match="was begun with"):
        run_replay(FolderTopic(path), 2)
