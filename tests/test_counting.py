"""Tests that a stream's running total stays exact across failures and adds no Spark jobs."""

import queue
import time

import pytest
from pyspark.errors import StreamingQueryException
from support import (
    append_rows,
    as_messages,
    delete_last_commit,
    collect_rows,
    count_jobs_and_input_records,
)

from roadbeat.plans.stages.ingest_stages import message_count
from roadbeat.sources.topics import open_position_topic
from roadbeat.streaming.batches import drain_and_stop, start_foreach_batch
from roadbeat.streaming.counting import MessageCounter, start_counting
from roadbeat.streaming.ingest import Destination, start_ingest


def send(data_dir, count: int) -> str:
    return append_rows(data_dir, "position_messages", as_messages([None] * count))


def test_total_is_correct_after_restart_and_batch_replay(spark, tmp_path):
    def send_and_get_total(count):
        return collect_rows(
            message_count(spark, send(tmp_path, count), f"{tmp_path}/out")
        )[0][0]

    assert [send_and_get_total(count) for count in (0, 5, 3)] == [0, 5, 8]
    delete_last_commit(tmp_path / "out" / "count")
    assert send_and_get_total(1) == 9


def test_failed_batch_is_counted_only_after_successful_retry(spark, tmp_path):
    messages_df = open_position_topic(send(tmp_path, 5)).subscribe(spark)
    counter = MessageCounter(spark, checkpoint := f"{tmp_path}/checkpoint")

    def fail_batch(batch_df, batch_id):
        with counter.counting(batch_df, batch_id) as counted_df:
            counted_df.collect()
            raise OSError("The sink is down.")

    with pytest.raises(StreamingQueryException, match="is down"):
        drain_and_stop(start_foreach_batch(messages_df, fail_batch, checkpoint))
    assert counter.tally().messages == 0
    drain_and_stop(start_counting(messages_df, checkpoint))
    assert counter.tally().messages == 5


def test_counting_adds_no_jobs_or_scans(spark, tmp_path):
    messages_df = open_position_topic(send(tmp_path, 50)).subscribe(spark)

    def write_to_noop(batch_df, _):
        batch_df.write.format("noop").mode("append").save()

    baseline_cost = count_jobs_and_input_records(
        spark,
        lambda: drain_and_stop(
            start_foreach_batch(messages_df, write_to_noop, f"{tmp_path}/a")
        ),
    )
    assert (
        count_jobs_and_input_records(
            spark, lambda: drain_and_stop(start_counting(messages_df, f"{tmp_path}/b"))
        )
        == baseline_cost
    )


def test_ingest_reports_total_and_removes_listener(spark, tmp_path):
    session = spark.newSession()
    totals = queue.Queue()
    destination = Destination.under(f"{tmp_path}/out")
    for count in (30, 0, 12):
        messages_df = open_position_topic(send(tmp_path, count)).subscribe(session)
        drain_and_stop(
            start_ingest(
                messages_df,
                destination,
                preview=lambda df: df.count(),
                report=totals.put,
            )
        )
    assert [totals.get(timeout=30) for _ in range(3)] == [30, 30, 42]
    deadline = time.monotonic() + 30
    while len(session.streams._jsqm.listListeners()):
        assert time.monotonic() < deadline
        time.sleep(0.05)
