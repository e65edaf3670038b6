"""The position topic, backed by Kafka or by a folder that emulates it.

Both implementations return ``msg_partition``, ``msg_offset``, ``broker_ts`` and ``value``.
"""

import json
import uuid
from contextlib import closing
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from roadbeat.operators.partitions import (
    get_parallelism,
    has_enough_partitions,
    repartition_if_small,
)
from roadbeat.schemas import MESSAGE_SCHEMA, POSITION_TOPIC
from roadbeat.sources.folders import (
    is_complete,
    is_folder,
    java_class,
    glob_paths,
    get_size_bytes,
)
from roadbeat.sources.offsets import (
    Offsets,
    OffsetRange,
    at_or_after,
    collect_offset_ranges,
    offset_ranges_from_footers,
)
from roadbeat.sources.send_ids import with_send_ids
from roadbeat.sources.stores import write_unsorted
from roadbeat.sources.tables import BYTES_PER_BATCH, stream_files, table_path

SEND_ID_HEADER = "send-id"

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_KAFKA = "org.apache.kafka"


class Topic(Protocol):
    """A log of keyless messages."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish the ``value`` column; ``label`` identifies this send across retries."""

    def read(self, spark: SparkSession, starts: Offsets | None = None) -> DataFrame:
        """Read messages from ``starts`` (default: earliest offsets) up to the latest offsets."""

    def subscribe(
        self, spark: SparkSession, starts: Offsets | None = None
    ) -> DataFrame:
        """Stream existing and new messages from ``starts`` (default: earliest offsets)."""

    def spans(self, spark: SparkSession) -> dict[int, OffsetRange] | None:
        """Return each partition's offset range, or None if that requires scanning messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each send adds a segment, and retries are idempotent."""

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int = BYTES_PER_BATCH

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        spark = messages.sparkSession
        label = label or uuid.uuid4().hex
        # Unpartitioned segments are named with a hyphen instead of an equals sign.
        if is_complete(spark, f"{self.path}/{{segment={label},segment-{label}}}"):
            return
        base_offset = len(glob_paths(spark, f"{self.path}/*/_SUCCESS")) << _ROW_BITS
        row_number = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        records = messages.select(
            spark_partition_id().cast("long").alias("msg_partition"),
            (row_number + base_offset).alias("msg_offset"),
            current_timestamp().alias("broker_ts"),
            "value",
            spark_partition_id().alias("partition"),
        )
        write_unsorted(records, f"{self.path}/segment={label}", "partition")

    def read(self, spark: SparkSession, starts: Offsets | None = None) -> DataFrame:
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
        messages = reader.parquet(self.path)
        return messages.filter(at_or_after(starts)) if starts else messages

    def subscribe(
        self, spark: SparkSession, starts: Offsets | None = None
    ) -> DataFrame:
        rate_limits = self.files_per_batch, self.bytes_per_batch
        messages = stream_files(spark, self.path, MESSAGE_SCHEMA, *rate_limits)
        if starts:
            messages = messages.filter(at_or_after(starts))
        if has_enough_partitions(self.read(spark)):
            return messages
        return messages.repartition(get_parallelism(messages))

    def spans(self, spark: SparkSession) -> dict[int, OffsetRange] | None:
        # Footer statistics cover a whole file, and other writers mix partitions within a file.
        entries = (
            path.rpartition("/")[2] for path in glob_paths(spark, f"{self.path}/[^_.]*")
        )
        if {entry.partition("=")[0] for entry in entries} != {"segment"}:
            return None
        partition_cols = "segment", "partition"
        return collect_offset_ranges(
            offset_ranges_from_footers(
                spark, self.path, MESSAGE_SCHEMA, *partition_cols
            )
        )

    def in_batches(
        self, spark: SparkSession, batches: int, spare_folder: str
    ) -> "FolderTopic":
        """Return a topic that streams the same backlog in about ``batches`` or more micro-batches.

        A file cannot span micro-batches, so a single-file topic is first range-partitioned by
        arrival time and written to ``spare_folder``.
        """
        if is_folder(spark, self.path):
            batch_bytes = min(
                get_size_bytes(spark, self.path) // batches + 1, self.bytes_per_batch
            )
            return FolderTopic(self.path, bytes_per_batch=batch_bytes)
        if not is_complete(spark, spare_folder):
            partitioned_df = self.read(spark).repartitionByRange(
                batches, "broker_ts", "msg_offset"
            )
            partitioned_df.write.mode("overwrite").parquet(spare_folder)
        return FolderTopic(spare_folder, files_per_batch=1)

    @staticmethod
    def segment_number() -> Column:
        """Return the zero-based index of the segment that a message was published in."""
        return shiftright("msg_offset", _ROW_BITS)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, accessed through Spark's Kafka connector.

    A retried send produces duplicates, but each has the same ``send_id`` as the original.
    The ID is sent in a header, so messages stay keyless and their payloads are unchanged.
    """

    servers: str
    name: str = POSITION_TOPIC
    messages_per_batch: int | None = None

    def write_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read_options(self, tasks: int, starts: Offsets | None = None) -> dict[str, str]:
        """Return read options for at least ``tasks`` tasks, even with fewer topic partitions."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: starts}) if starts else "earliest"
            ),
            "minPartitions": str(tasks),
            "includeHeaders": "true",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        records = self.as_records(messages, label or uuid.uuid4().hex)
        records.write.format("kafka").options(**self.write_options()).save()

    def read(self, spark: SparkSession, starts: Offsets | None = None) -> DataFrame:
        options = self.read_options(spark.sparkContext.defaultParallelism, starts)
        return self.as_messages(spark.read.format("kafka").options(**options).load())

    def subscribe(
        self, spark: SparkSession, starts: Offsets | None = None
    ) -> DataFrame:
        options = self.read_options(spark.sparkContext.defaultParallelism, starts)
        return self.as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def spans(self, spark: SparkSession) -> dict[int, OffsetRange]:
        # The connector has no API for offset ranges, so use the Kafka client that comes with it.
        deserializer = f"{_KAFKA}.common.serialization.ByteArrayDeserializer"
        config = {"bootstrap.servers": self.servers}
        config |= {"key.deserializer": deserializer, "value.deserializer": deserializer}
        consumer_cls = java_class(spark, f"{_KAFKA}.clients.consumer.KafkaConsumer")
        topic_partition_cls = java_class(spark, f"{_KAFKA}.common.TopicPartition")
        with closing(consumer_cls(config)) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            partitions = [
                topic_partition_cls(self.name, partition_id)
                for partition_id in partition_ids
            ]
            starts = consumer.beginningOffsets(partitions)
            ends = consumer.endOffsets(partitions)
        return {
            partition_id: OffsetRange(starts[tp], ends[tp])
            for partition_id, tp in zip(partition_ids, partitions)
        }

    @staticmethod
    def as_records(messages: DataFrame, label: str) -> DataFrame:
        """Build the ``value`` and ``headers`` columns for the Kafka sink."""
        header = struct(lit(SEND_ID_HEADER).alias("key"), col("send_id").alias("value"))
        return with_send_ids(messages, label).select(
            "value", array(header).alias("headers")
        )

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map Kafka records to the common message schema, extracting ``send_id`` if present."""
        columns = [
            col("partition").cast("long").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("broker_ts"),
            col("value"),
        ]
        if "headers" in records.columns:
            id_headers = F.filter(
                "headers", lambda header: header["key"] == SEND_ID_HEADER
            )
            columns.append(get(id_headers, 0)["value"].alias("send_id"))
        return records.select(*columns)


def open_position_topic(data_dir: str) -> FolderTopic:
    """Open the position topic stored in a data folder."""
    return FolderTopic(table_path(data_dir, "position_messages"))


def read_messages_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages in a data folder, repartitioning if needed to use all cores."""
    return repartition_if_small(open_position_topic(data_dir).read(spark))


def open_topic(uri: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port,host:port/name``, or else a folder topic."""
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name or POSITION_TOPIC)
    return FolderTopic(uri)
