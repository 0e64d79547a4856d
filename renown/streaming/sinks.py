"""Streaming sinks that recover from restarts without data loss or duplicates.

Appends use Spark's Parquet sink, which commits each micro-batch exactly once. Updates are
upserts by key, so replaying a micro-batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from renown.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from renown.sources.versioned import VersionedTable

# Late records are never dropped, so state never expires. RocksDB keeps it on disk, off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and compaction settings for a stream.

    Without a trigger ``interval`` such as ``"1 minute"``, the stream processes all available data
    and stops. A target table's bucket is compacted once it has ``compact_after`` pending upserts.
    """

    checkpoint: str
    interval: str | None = None
    compact_after: int = 20


@dataclass(frozen=True)
class StreamingJob:
    """A running job's streaming queries and a function that reads their current output."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Await termination and return the output. If any query fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. Restarting it with the same checkpoint resumes processing."""
        for query in self.queries:
            query.stop()


def _start(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings, name: str
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{settings.checkpoint}/{name}")
    if settings.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.interval)
    defaults = {
        **_STATE_STORE_SETTINGS,
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
    }
    # A query copies the session config on start, so the original config can be restored afterwards.
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def append_to_folder(
    df: DataFrame, path: str, settings: StreamSettings, name: str, *partition_by: str
) -> StreamingJob:
    """Append each micro-batch of ``df`` to a Parquet folder."""
    spark = df.sparkSession
    writer = (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )
    query = _start(spark, writer, settings, name)
    return StreamingJob((query,), lambda: spark.read.schema(df.schema).parquet(path))


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame], None],
    settings: StreamSettings,
    name: str,
) -> StreamingQuery:
    """Call ``handler``, which must be idempotent, with each micro-batch's new or updated rows."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: handler(batch)
    )
    return _start(df.sparkSession, writer, settings, name)


def upsert_batch(
    table: VersionedTable, df: DataFrame, settings: StreamSettings
) -> None:
    """Upsert a micro-batch, then compact the buckets that have reached the upsert threshold."""
    table.upsert(df)
    table.fold_upserts(settings.compact_after)


@contextmanager
def kept(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across writes. Lost partitions are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def upsert_into_table(
    df: DataFrame,
    table: VersionedTable,
    settings: StreamSettings,
    name: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingJob:
    """Apply ``prepare`` to each micro-batch's new or updated rows and upsert the result."""
    query = for_each_batch(
        df, lambda batch: upsert_batch(table, prepare(batch), settings), settings, name
    )
    return StreamingJob((query,), table.read)
