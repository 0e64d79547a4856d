"""Helpers for running Python code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Tool = TypeVar("Tool")

TRANSFER_BYTES, BATCH_BYTES = 5_500_000, 3_000_000
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 1024


def make_scalar_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each value, including nulls."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        _release_memory()
        return pa.array(
            (func(value.as_py()) for value in values), arrow_type, size=len(values)
        )

    return arrow_udf(apply, return_type)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``func``, which may yield any number."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in zip(*batch.columns))
        output_rows = func(tuple(value.as_py() for value in row) for row in input_rows)
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(map_partition, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: Any
) -> Callable[[], Tool]:
    """Return a getter that lazily calls ``factory(*args)`` and caches it in each Python worker.

    The arguments are broadcast, so the caller must limit their size. Workers retain broadcast
    values across tasks, so the instance and anything it has memoised are reused.
    """
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["parts"])
        return cache["tool"]

    return get_or_create


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds at most about ``max_bytes`` of ``text``.

    This bounds a task's working memory. A single text that exceeds the limit is never split.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        target_offsets = np.linspace(
            0, ends[-1], ends[-1] // max_bytes + 1, endpoint=False
        )
        split_indices = np.unique(
            [*np.searchsorted(ends, target_offsets), batch.num_rows]
        )
        for start, end in pairwise(split_indices):
            yield batch.slice(start, end - start)
            _release_memory()


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string, substituting the replacement character for invalid UTF-8."""
    return make_valid_utf8(col(col_name).cast("string")).alias(col_name)


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with duplicate or null ids."""
    return xxhash64(sanitize_utf8("text")).alias("text_hash")


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, the columns that text operators send to Python.

    Also lowers the session's Arrow batch size unless it is already configured. By default Spark
    sends up to 64 MB per batch, and both the JVM and the Python worker hold several copies.
    """
    conf = documents.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, TRANSFER_BYTES)
    return documents.select(col("doc_id").cast("bigint"), sanitize_utf8("text"))


def _release_memory() -> None:
    """Release unused Arrow memory so reused workers don't retain each operator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
