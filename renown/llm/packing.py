"""Pack documents into training sequences, placing similar documents next to each other.

Each document's token counts are feature-hashed and randomly projected to a few dimensions.
Documents are range-sorted by the Hilbert key of that projection and concatenated into a token
stream, which is split into sequences. Only the last sequence needs padding, and the result is
independent of partitioning. Texts are tokenized once, the sort shuffles only keys and lengths,
and the token ids are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from renown.llm.hilbert import KEY_BITS, hilbert_keys
from renown.llm.tasks import select_document_texts, cache_per_worker, split_text_batches
from renown.llm.token_ids import TokenEncoder, token_id_dtype
from renown.operators.groups import exclusive_prefix_sum
from renown.session import get_shuffle_partitions
from renown.sources.scratch import materialize

MAX_TOKENIZER_BYTES = 64 << 20
HASHED_FEATURES = 1024
_TOKENIZED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"


@dataclass(frozen=True)
class PackedDocuments:
    """The result of packing. ``ids`` columns are ``dtype`` buffers, ready for training loaders.

    ``pieces`` has one row per document segment within a sequence, with columns ``doc_id``,
    ``start`` (in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence), ``curve_key`` and ``ids``.
    """

    pieces: DataFrame
    dtype: np.dtype
    sequence_tokens: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return ``doc_ids``, ``offsets``, ``tokens`` and ``ids`` for each ``sequence_id``.

        A short sequence is padded to full length, unless its length is a power of two.
        """
        sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
        grouped = self.pieces.groupBy("sequence_id").agg(
            sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
        )
        ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        padding = np.array(pad_id, self.dtype).tobytes()
        padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(
            self.sequence_tokens
        )
        return grouped.select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            "tokens",
            rpad(ids, padded_length * self.dtype.itemsize, lit(padding)).alias("ids"),
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    dimensions: int = 6,
    seed: int = 0,
) -> PackedDocuments:
    """Tokenize documents, append ``end_id`` to each, and pack them in Hilbert curve order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. A null or empty text produces
    only ``end_id``, and a long text spans as many sequences as needed. Ties on the curve key are
    broken by ``doc_id``. Every row is packed, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces no pieces.
    """
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"A tokenizer file may have at most {MAX_TOKENIZER_BYTES} bytes"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = token_id_dtype(tokenizer_json)
    get_encoder = cache_per_worker(
        documents.sparkSession, TokenEncoder, tokenizer_json, dtype
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = np.random.default_rng(seed).standard_normal(
            (dimensions, HASHED_FEATURES)
        )
        for batch in split_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            ids_per_doc = [ids[start:end] for start, end in pairwise(offsets)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": _compute_curve_keys(ids_per_doc, projection),
                    "doc_tokens": np.diff(offsets),
                    "ids": [token_ids.tobytes() for token_ids in ids_per_doc],
                }
            )

    tokenized = select_document_texts(documents).mapInArrow(tokenize, _TOKENIZED_SCHEMA)
    indexed = materialize(
        tokenized.withColumn("row_id", monotonically_increasing_id()), "token-ids"
    )
    positioned = indexed.join(_compute_token_offsets(indexed), "row_id")
    return PackedDocuments(
        _cut(positioned, sequence_tokens, dtype.itemsize), dtype, sequence_tokens
    )


def _compute_curve_keys(
    ids_per_doc: list[np.ndarray], projection: np.ndarray
) -> np.ndarray:
    """Return the Hilbert key of each document's projected vector of hashed token counts."""
    points = np.empty((len(ids_per_doc), len(projection)))
    for point, ids in zip(points, ids_per_doc):
        counts = np.bincount(ids % HASHED_FEATURES, minlength=HASHED_FEATURES)
        # Square roots of relative frequencies downweight common tokens and form a unit vector, so
        # each projected coordinate is roughly standard normal. The logistic function below then
        # distributes the coordinates evenly over the grid.
        point[:] = np.einsum("ij,j->i", projection, np.sqrt(counts / len(ids)))
    bits = min(KEY_BITS // len(projection), 16)
    cells = ((1 << bits) - 1) / (1 + np.exp(-1.7 * points))
    return hilbert_keys(cells.astype(np.int64), bits)


def _compute_token_offsets(df: DataFrame) -> DataFrame:
    """Return the ``position`` of each ``row_id``: its global token offset in curve order.

    The range partitioning key includes the ids, so duplicates with the same curve key can span
    partitions. Partitions are materialized before summing because Spark resamples the range
    boundaries on each execution of a plan.
    """
    sort_keys = ["curve_key", "doc_id", "row_id"]
    partitioned = df.select(*sort_keys, "doc_tokens").repartitionByRange(*sort_keys)
    ranges = materialize(
        partitioned.withColumn("range", spark_partition_id()), "curve-ranges"
    )
    totals = ranges.groupBy("range").agg(F.sum("doc_tokens").alias("tokens"))
    offsets = totals.select(
        "range", exclusive_prefix_sum(col("tokens"), [], ["range"]).alias("base")
    )
    position = col("base") + exclusive_prefix_sum(
        col("doc_tokens"), ["range"], sort_keys
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    left, right = (
        side.repartitionById(num_partitions, "range") for side in (ranges, offsets)
    )
    return left.join(right, "range").select("row_id", position.alias("position"))


def _cut(df: DataFrame, sequence_tokens: int, bytes_per_id: int) -> DataFrame:
    """Split documents at sequence boundaries, based on their ``position`` in the token stream."""
    position = col("position")
    size = lit(sequence_tokens)
    end = position + col("doc_tokens")
    sequence_ids = sequence(
        *(call_function("div", pos, size) for pos in (position, end - 1))
    )

    def build_piece(sequence_id: Column) -> Column:
        global_start = greatest(position, sequence_id * size)
        start = global_start - position
        length = least(end, (sequence_id + 1) * size) - global_start
        ids = substring("ids", start * bytes_per_id + 1, length * bytes_per_id)
        return struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (global_start % size).alias("offset"),
            ids.alias("ids"),
        )

    return df.select(
        "doc_id",
        "doc_tokens",
        "curve_key",
        inline(transform(sequence_ids, build_piece)),
    )
