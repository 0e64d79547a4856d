"""Inference with an exported ONNX model on the executors, without a model server."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from renown.functions.compute_once import with_computed_columns
from renown.functions.tensors import PAD_ID
from renown.functions.text import has_text
from renown.models.onnx_file import OnnxModelWriter
from renown.models.tokenizer import MAX_VOCABULARY, Tokenizer
from renown.sources.files import copy_file, create_file, get_qualified_path
from renown.sources.scratch import scratch_path

_INPUT_TYPES = {
    "tensor(int64)": np.int64,
    "tensor(int32)": np.int32,
    "tensor(float)": np.float32,
    "tensor(bool)": np.bool_,
}


class OnnxScorer:
    """Scores texts with an ONNX model that maps ``input_ids`` to ``logits`` (negative, positive).

    The model is loaded once per task. Every text is padded to the tokenizer's maximum length, so
    its result does not depend on the other texts in its batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, tokenizer: Tokenizer, batch_size: int = 32
    ) -> None:
        self._network = _distribute_model(spark, path)
        self._tokenizer = tokenizer
        self._batch_size = batch_size

    def score(self, df: DataFrame) -> DataFrame:
        """Set ``neg_logit``, ``pos_logit`` and ``sentiment``; all null for a null or blank text."""
        model_file = self._network
        max_length = self._tokenizer.max_length
        batch_size = self._batch_size

        @arrow_udf("array<float>")
        def run_inference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            session = create_inference_session(SparkFiles.get(model_file))
            for ids in batches:
                yield _predict_logits(session, ids, max_length, batch_size)

        text, logits = col("text"), col("_logits")
        ids = self._tokenizer.token_ids(when(has_text(text), text))
        outputs = {
            "neg_logit": logits[0],
            "pos_logit": logits[1],
            "sentiment": (logits[1] > logits[0]).cast("int"),
        }
        return (
            with_computed_columns(df, _logits=run_inference(ids))
            .withColumns(outputs)
            .drop("_logits")
        )


def _distribute_model(spark: SparkSession, path: str) -> str:
    """Distribute a copy of the model to the executors and return its unique file name."""
    staged_path = scratch_path(spark, "network")
    copy_file(spark, path, staged_path)
    spark.sparkContext.addFile(get_qualified_path(spark, staged_path))
    return staged_path.rpartition("/")[2]


def create_inference_session(path: str):
    """Create a single-threaded inference session, since Spark runs one task per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        path, options, providers=["CPUExecutionProvider"]
    )


def build_padded_id_matrix(ids: pa.ListArray, max_length: int) -> np.ndarray:
    """Build a matrix with one row per list of token ids, padded to ``max_length``."""
    lengths = ids.value_lengths().to_numpy()
    matrix = np.full((len(ids), max_length), PAD_ID, np.int64)
    matrix[np.arange(max_length) < lengths[:, None]] = ids.flatten().to_numpy()
    return matrix


def run_batch(session, input_ids: np.ndarray) -> np.ndarray:
    """Return logits for a padded batch, passing an attention mask and segment ids if required."""
    tensors = {
        "input_ids": input_ids,
        "attention_mask": input_ids != PAD_ID,
        "token_type_ids": np.zeros_like(input_ids),
    }
    inputs = session.get_inputs()
    feed = {
        spec.name: np.asarray(tensors[spec.name], _INPUT_TYPES[spec.type])
        for spec in inputs
    }
    return session.run(["logits"], feed)[0]


def _predict_logits(
    session, ids: pa.ListArray, max_length: int, batch_size: int
) -> pa.Array:
    """Return two logits per list of token ids, or null for a null list."""
    if session.get_inputs()[0].shape[0] == 1:
        batch_size = 1
    logits = np.zeros((len(ids), 2), np.float32)
    valid_indices = np.flatnonzero(ids.is_valid())
    for start in range(0, len(valid_indices), batch_size):
        indices = valid_indices[start : start + batch_size]
        logits[indices] = run_batch(
            session, build_padded_id_matrix(ids.take(indices), max_length)
        )
    offsets = np.arange(0, logits.size + 1, 2, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, logits.ravel(), mask=ids.is_null())


def export_lexicon_to_onnx(lexicon: DataFrame, path: str) -> None:
    """Export a lexicon as an ONNX model whose logits are 0 and the sum of the token weights."""
    weighted = lexicon.filter((col("weight") != 0) & (col("token_id") != PAD_ID))
    min_id, max_id = lexicon.agg(F.min("token_id"), F.max("token_id")).first()
    if min_id < 0 or max_id >= MAX_VOCABULARY:
        raise ValueError(f"Token ids must lie between 0 and {MAX_VOCABULARY}")
    weight_table = np.zeros((max_id + 1, 2), np.float32)
    for token_id, weight in weighted.select("token_id", "weight").collect():
        weight_table[token_id, 1] = weight
    writer = OnnxModelWriter()
    token_logits = writer.apply("Gather", weight_table, writer.input("input_ids"))
    logits = writer.apply(
        "ReduceSum", token_logits, np.array([1], np.int64), keepdims=0
    )
    create_file(lexicon.sparkSession, path, writer.finish(logits))
