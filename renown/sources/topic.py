"""Kafka and file-based implementations of the comment topic."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from renown.schemas import TABLE_SCHEMAS
from renown.sources.files import create_file, exists, list_dir
from renown.sources.scratch import PARQUET_OPTIONS
from renown.sources.tables import (
    DEFAULT_BATCH,
    BatchSize,
    create_empty_df,
    ensure_scan_parallelism,
    stream_parquet,
)
from renown.sources.versioned import VersionedTable

RECORD_SCHEMA = TABLE_SCHEMAS["topic_records"]
REJECT_SCHEMA = "partition_no int, record_offset bigint, reason string, record_key binary, record_value binary"
# The low bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """A log of key-value records, each identified by its partition and offset."""

    def read(self) -> DataFrame:
        """Read all partitions from earliest to latest offset. Fails if the topic is missing."""

    def read_run(self, run_id: int) -> DataFrame:
        """Read a run's records, excluding other runs where the backend supports it."""

    def read_stream(self, batch_size: BatchSize = DEFAULT_BATCH) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""

    def append(self, records: DataFrame, run_id: int) -> None:
        """Append a run's binary ``record_key`` and ``record_value`` pairs to the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with one folder per run. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return ensure_scan_parallelism(self._scan(self.path))

    def read_run(self, run_id: int) -> DataFrame:
        if not exists(self.spark, self._run_folder(run_id)):
            return create_empty_df(self.spark, RECORD_SCHEMA)
        return ensure_scan_parallelism(self._scan(self._run_folder(run_id)))

    def read_stream(self, batch_size: BatchSize = DEFAULT_BATCH) -> DataFrame:
        return stream_parquet(self.spark, self.path, RECORD_SCHEMA, batch_size)

    def append(self, records: DataFrame, run_id: int) -> None:
        """Write one topic partition per task, at offsets above all existing ones."""
        offset = (
            monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
            + self._claim_offsets()
        )
        records.select(
            spark_partition_id().alias("partition_no"),
            offset.alias("record_offset"),
            convert_timezone(None, lit("UTC"), localtimestamp()).alias("sent_at"),
            "record_key",
            "record_value",
        ).write.mode("append").options(**PARQUET_OPTIONS).parquet(
            self._run_folder(run_id)
        )

    def _run_folder(self, run_id: int) -> str:
        return f"{self.path}/run-{run_id}"

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )

    def _claim_offsets(self) -> int:
        """Reserve an offset range and return its starting offset.

        Existing files are scanned for their maximum offset only on the first reservation.
        """
        marker_dir = f"{self.path}/_next_offset"
        start_offset = 0
        if offset_markers := list_dir(self.spark, marker_dir):
            start_offset = max(map(int, offset_markers))
        elif exists(self.spark, self.path):
            start_offset = (
                self._scan(self.path).agg(F.max("record_offset") + 1).first()[0] or 0
            )
        create_file(self.spark, f"{marker_dir}/{start_offset + _ROW_INDEX_MASK + 1}")
        return start_offset


def from_kafka(messages: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    sent_at = convert_timezone(None, lit("UTC"), col("timestamp").cast("timestamp_ntz"))
    return messages.select(
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        sent_at.alias("sent_at"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """An existing Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self._source()).load()
        )

    def read_run(self, run_id: int) -> DataFrame:
        """Read all retained records, since Kafka cannot filter by run."""
        return self.read()

    def read_stream(self, batch_size: BatchSize = DEFAULT_BATCH) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self._source())
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", batch_size.records_per_batch).load()
        )

    def append(self, records: DataFrame, run_id: int) -> None:
        """Publish records. Task retries may send duplicates, so consumers deduplicate by key."""
        messages = records.select("record_key", "record_value").toDF("key", "value")
        writer = messages.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.option("topic", self.name).save()

    def _source(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port/name``, or a folder topic for any other URI."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/name, got {uri}")
    return KafkaTopic(spark, servers, name)


def open_reject_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the dead-letter table of rejected records, deduplicated by offset and partition."""
    return VersionedTable(spark, path, REJECT_SCHEMA, ["record_offset", "partition_no"])
