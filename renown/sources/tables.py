"""Readers for input tables at ``<folder>/<name>.parquet``, either a single file or a directory."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from renown.schemas import TABLE_SCHEMAS
from renown.sources.files import is_file


@dataclass(frozen=True)
class BatchSize:
    """Micro-batch size limits for file and Kafka sources.

    A backlog is processed over multiple micro-batches; no data is skipped.
    """

    files_per_batch: int = 256
    records_per_batch: int = 10_000_000


DEFAULT_BATCH = BatchSize()


def table_path(folder: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _repartition_if_few_splits(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * scan_df.rdd.getNumPartitions() <= parallelism
        else df
    )


def ensure_scan_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few input splits.

    A single split of compressed text can be expensive to parse. Large tables already have
    enough splits and are returned unchanged, without a shuffle.
    """
    return _repartition_if_few_splits(scan_df, scan_df)


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table. Set ``spread`` to ensure parallelism for expensive per-row work."""
    scan_df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
    return ensure_scan_parallelism(scan_df) if spread else scan_df


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_size: BatchSize = DEFAULT_BATCH
) -> DataFrame:
    """Read the Parquet files at or under ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", batch_size.files_per_batch
    )
    if not is_file(spark, path):
        return reader.parquet(path, recursiveFileLookup=True)
    # The file source only accepts a single file as a glob, so use one that matches just `path`.
    parent, separator, file_name = path.rpartition("/")
    stream_df = reader.parquet(f"{parent}{separator}{{{file_name}}}")
    return _repartition_if_few_splits(
        stream_df, spark.read.schema(schema).parquet(path)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_size: BatchSize = DEFAULT_BATCH
) -> DataFrame:
    """Read an input table as a stream."""
    return stream_parquet(
        spark, table_path(folder, name), TABLE_SCHEMAS[name], batch_size
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame for a small report or parameter list without starting Python workers."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_products_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame from a small collection of product names."""
    return create_small_df(
        spark, [{"product": name} for name in names], "product string"
    )
