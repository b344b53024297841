"""Topics of keyed messages, backed by Kafka or by a Parquet directory that emulates it.

Both are read as `holdfast.schema.MESSAGES_SCHEMA` and written from `msg_key` and `msg_value`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamWriter

from holdfast.schema import MESSAGES_SCHEMA
from holdfast.sources.tables import AppendTable

# Producer settings: wait for all replicas, retry three times, compress.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "snappy",
}
# Default micro-batch size limits. Any excess is deferred to the next trigger.
_MESSAGES_PER_BATCH = "5000000"
_BYTES_PER_BATCH = str(4 * 1024**3)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self.consumer_options())
        )

    def read_stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.consumer_options())
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.save(
            format="kafka", mode="append", **self.producer_options()
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.producer_options())
        )

    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": _MESSAGES_PER_BATCH,
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select("offset", "partition", "timestamp", "key", "value").toDF(
        *MESSAGES_SCHEMA.names
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    return messages.select("msg_key", "msg_value").toDF("key", "value")


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, written either by batch jobs or by a single exactly-once stream."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._table().read()

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGES_SCHEMA)
        if "maxfilespertrigger" not in map(str.lower, self.options):
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        return reader.options(**self.options).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages to partition 0, with offsets greater than all existing ones."""
        last_offset = self.read().agg(coalesce(F.max("msg_offset"), lit(-1))).first()[0]
        metadata_cols = {
            "msg_offset": monotonically_increasing_id() + (last_offset + 1),
            "msg_partition": lit(0),
            "msg_time": current_timestamp(),
        }
        self._table().append(messages.withColumns(metadata_cols))

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        timestamped_df = messages.withColumn("msg_time", current_timestamp())
        return timestamped_df.writeStream.format("parquet").option("path", self.path)

    def _table(self) -> AppendTable:
        return AppendTable(self.spark, self.path, MESSAGES_SCHEMA)


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open a `KafkaTopic` for `kafka://host:port/name`, or a `FolderTopic` for any other URI."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri, options or {})
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not (servers and name):
        raise ValueError(f"Expected kafka://host:port/name, not {uri}")
    return KafkaTopic(spark, servers, name, options or {})
