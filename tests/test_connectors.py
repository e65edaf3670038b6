"""Tests that connectors deduplicate resent messages and replayed batches. No server is required."""

import hashlib
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, timestamp_seconds
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from support import (
    append_rows,
    as_messages,
    assert_same_rows,
    create_df,
    delete_last_commit,
    timestamp_at,
    position_payload,
    collect_rows,
)

from roadbeat.sources.send_ids import deduplicate_by_send_id, with_send_ids
from roadbeat.sources.stores import ConnectorStore, open_store
from roadbeat.sources.topics import KafkaTopic, open_position_topic
from roadbeat.streaming.batches import drain_and_stop
from roadbeat.streaming.ingest import Destination, ingest, start_ingest

# Schema of the records returned by Spark's Kafka connector.
RECORD_SCHEMA = (
    "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)


def create_values_df(spark, payloads):
    return create_df(
        spark, "value BINARY", [(payload and payload.encode(),) for payload in payloads]
    )


def test_send_ids_are_unique_and_independent_of_partitioning(spark):
    values_df = create_values_df(spark, ["same"] * 25_000 + ["other", None, None])
    first, second = (
        collect_rows(with_send_ids(values_df.repartition(n), "run-1")) for n in (1, 5)
    )
    assert (
        set(first) == set(second) and len({send_id for _, send_id in first}) == 25_003
    )
    assert not set(first) & set(collect_rows(with_send_ids(values_df, "run-2")))


def test_records_have_no_key_and_are_sorted_by_tick_within_partitions(spark):
    messages_df = spark.range(500).selectExpr(
        "id::STRING::BINARY AS value", "id AS tick"
    )
    records_df = KafkaTopic.as_records(messages_df.repartition(3), "run")
    assert records_df.columns == ["value", "headers"]
    rows = collect_rows(
        records_df.selectExpr("spark_partition_id()", "value::STRING::INT")
    )
    assert rows == sorted(rows)


def test_ingest_deduplicates_resent_records(spark, tmp_path):
    log_path = f"{tmp_path}/log"
    destination = Destination.under(f"{tmp_path}/out")
    send_indexes = iter(range(9))
    values_df = create_values_df(
        spark, [position_payload(0), position_payload(0), position_payload(5)]
    )

    def append_to_log(records_df):
        # Each send is timestamped a day before the previous one but must not be dropped as late.
        send_index = next(send_indexes)
        offset_cols = lit(send_index).alias(
            "partition"
        ), monotonically_increasing_id().alias("offset")
        timestamp_col = timestamp_seconds(lit(10**9 - 86_400 * send_index)).alias(
            "timestamp"
        )
        records_df.select("*", *offset_cols, timestamp_col).write.mode(
            "append"
        ).parquet(log_path)

    def ingest_and_count():
        records_df = spark.readStream.schema(RECORD_SCHEMA).parquet(log_path)
        drain_and_stop(start_ingest(KafkaTopic.as_messages(records_df), destination))
        raw_df, stats_df = destination.read(spark)
        return raw_df.count(), stats_df.agg(F.sum("vcount")).first()[0]

    append_to_log(KafkaTopic.as_records(values_df, "run-1").limit(2))
    append_to_log(KafkaTopic.as_records(values_df, "run-1"))
    assert ingest_and_count() == (3, 3)
    append_to_log(KafkaTopic.as_records(values_df.repartition(2), "run-1"))
    append_to_log(KafkaTopic.as_records(values_df, "run-2"))
    append_to_log(values_df)
    assert ingest_and_count() == (9, 9)
    all_messages_df = KafkaTopic.as_messages(
        spark.read.schema(RECORD_SCHEMA).parquet(log_path)
    )
    assert (
        all_messages_df.count(),
        deduplicate_by_send_id(all_messages_df).count(),
    ) == (14, 9)


class FakeCollection(ConnectorStore):
    """A store that writes through the fake connector and reads back its JSON files."""

    def read(self, spark):
        return spark.read.json(self.options["folder"])


@pytest.fixture
def collections(spark, tmp_path) -> Destination:
    class Writer(DataSourceWriter):
        """Write one file per document, upserting by ID only if ``operationType`` is ``replace``."""

        def __init__(self, options):
            self.folder = Path(options["folder"])
            self.mode = "w" if options.get("operationType") == "replace" else "x"
            self.id_field = options["idFieldList"]

        def write(self, rows):
            for row in rows:
                id_hash = hashlib.sha256(row[self.id_field].encode()).hexdigest()
                with (self.folder / f"{id_hash}.json").open(self.mode) as file:
                    json.dump(row.asDict(recursive=True), file, default=str)
            return WriterCommitMessage()

    class Documents(DataSource):
        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Documents)
    folders = [tmp_path / "raw", tmp_path / "stats"]
    for folder in folders:
        folder.mkdir()
    stores = (
        FakeCollection("Documents", {"folder": str(folder)}) for folder in folders
    )
    return Destination(*stores, f"{tmp_path}/checkpoint")


def test_replayed_batch_upserts_documents(spark, collections, tmp_path):
    def publish_batch(first_offset):
        payloads = [
            position_payload(0),
            position_payload(0),
            position_payload(0, link=None),
            "?",
        ]
        return open_position_topic(
            append_rows(
                tmp_path, "position_messages", as_messages(payloads, first_offset)
            )
        )

    def get_stored_counts(destination):
        raw_df, stats_df = destination.read(spark)
        return raw_df.count(), stats_df.agg(F.sum("vcount")).first()[0]

    assert get_stored_counts(ingest(spark, publish_batch(0), collections)) == (4, 4)
    unreachable_store = FakeCollection("Documents", {"folder": f"{tmp_path}/nowhere"})
    with pytest.raises(StreamingQueryException):
        ingest(
            spark,
            topic := publish_batch(4),
            replace(collections, stats=unreachable_store),
        )
    assert collections.raw.read(spark).count() == 8 and get_stored_counts(
        collections
    ) == (4, 4)
    assert get_stored_counts(ingest(spark, topic, collections)) == (8, 8)

    ids = collect_rows(collections.stats.read(spark).select("_id"))
    delete_last_commit(Path(collections.checkpoint))
    assert_same_rows(
        ingest(spark, topic, collections).stats.read(spark).select("_id"), ids
    )
    with_new_checkpoint = replace(collections, checkpoint=f"{tmp_path}/another")
    assert get_stored_counts(ingest(spark, topic, with_new_checkpoint)) == (16, 16)


def test_document_ids_do_not_collide_for_similar_keys(spark):
    store = open_store("mongodb://host/traffic.stats", "")
    expected_options = {
        "operationType": "replace",
        "idFieldList": "_id",
        "upsertDocument": "true",
    }
    assert expected_options.items() <= store.write_options().items()
    keys = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("a", "null"),
        ('a","link":"', None),
        (None, None),
    ]
    stats_df = store.documents(
        create_df(spark, "time STRING, link STRING", keys), "stream", 7
    )
    timestamp_keys = [
        ((timestamp_at(0).replace(microsecond=micros),),) for micros in (1, 2)
    ]
    raw_df = store.documents(
        create_df(spark, "doc_id STRUCT<at: TIMESTAMP>", timestamp_keys), "stream", 7
    )
    assert stats_df.select("_id").union(raw_df.select("_id")).distinct().count() == 8
