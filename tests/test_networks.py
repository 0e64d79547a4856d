"""Tests for tokenization and ONNX model scoring."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from renown.models.network import OnnxScorer, export_lexicon_to_onnx
from renown.models.onnx_file import OnnxModelWriter
from renown.queries import topic, topic_sql, training
from renown.queries.inputs import load_lexicon_tokenizer
from renown.sources.tables import read_table
from tests.brute_force import ReferenceWordPieceTokenizer, is_blank, read_valid_reviews
from tests.support import assert_rows_equal, run_sql, read_table_rows


def read_topic_texts(data_dir: str) -> list[tuple]:
    query = (
        f"SELECT partition_no, record_offset, text FROM ({topic_sql.DECODE_RECORDS})"
    )
    return run_sql(data_dir, query)[1]


def pad(ids: list[int], length: int) -> list[int]:
    return ids + [0] * (length - len(ids))


def test_token_ids_are_padded_to_fixed_length(spark, tables_dir):
    ref_tokenizer = ReferenceWordPieceTokenizer(tables_dir)
    expected = [
        (*record_id, len(ids := ref_tokenizer.model_input(text)), pad(ids, 512))
        for *record_id, text in read_topic_texts(tables_dir)
        if text is not None
    ]
    assert any(row[2] == 512 for row in expected)
    assert_rows_equal(topic.tokenize_fixed(spark, tables_dir), expected)


def test_training_set_is_padded_to_longest_sequence(spark, tables_dir):
    ref_tokenizer = ReferenceWordPieceTokenizer(tables_dir)
    reviews = read_valid_reviews(tables_dir)
    encoded = [ref_tokenizer.model_input(review["reviews"]) for review in reviews]
    max_length = max(map(len, encoded))
    expected = [
        (review["review_id"], review["polarity"] - 1, len(ids), pad(ids, max_length))
        for review, ids in zip(reviews, encoded)
    ]
    assert_rows_equal(training.tokenize_training_set(spark, tables_dir), expected)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.text(st.characters(max_codepoint=0x52F)), min_size=40, max_size=40))
def test_tokenizer_matches_reference_on_arbitrary_text(spark, small_dir, texts):
    ids_col = load_lexicon_tokenizer(spark, small_dir).token_ids(col("text"))
    tokenized_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select("text", ids_col)
    ref_tokenizer = ReferenceWordPieceTokenizer(small_dir)
    assert_rows_equal(
        tokenized_df, [(text, ref_tokenizer.model_input(text)) for text in texts]
    )


def test_exported_model_sums_token_weights(spark, tables_dir):
    ref_tokenizer = ReferenceWordPieceTokenizer(tables_dir)
    weights = {
        row["token_id"]: row["weight"] for row in read_table_rows(tables_dir, "lexicon")
    }
    expected = []
    for *record_id, text in read_topic_texts(tables_dir):
        total = float(
            sum(weights[token_id] for token_id in ref_tokenizer.model_input(text or ""))
        )
        outputs = (None, None, None) if is_blank(text) else (0.0, total, int(total > 0))
        expected.append((*record_id, *outputs))
    assert_rows_equal(topic.exported_network_scoring(spark, tables_dir), expected)


@pytest.mark.parametrize(("mask_type", "batch"), [("float32", "batch"), ("int64", 1)])
def test_attention_mask_is_passed_when_declared(
    spark, odd_dir, tmp_path, mask_type, batch
):
    writer = OnnxModelWriter()
    writer.input("input_ids", shape=(batch, 512))
    mask = writer.apply(
        "Cast", writer.input("attention_mask", mask_type, (batch, 512)), to=1
    )
    count_weights = np.tile(np.array([0, 1], np.float32), (512, 1))
    path = tmp_path / "counts-tokens.onnx"
    path.write_bytes(writer.finish(writer.apply("MatMul", mask, count_weights)))
    texts_df = spark.createDataFrame([("good",), (None,), ("not bad!",)], "text string")
    scored_df = OnnxScorer(
        spark, str(path), load_lexicon_tokenizer(spark, odd_dir)
    ).score(texts_df)
    token_counts = [("good", 3.0), (None, None), ("not bad!", 5.0)]
    assert_rows_equal(scored_df.select("text", "pos_logit"), token_counts)


def test_models_with_same_file_name_do_not_collide(spark, odd_dir, tmp_path):
    lexicon_df = read_table(spark, odd_dir, "lexicon")
    tokenizer = load_lexicon_tokenizer(spark, odd_dir)
    scorers = {}
    for weight in (2, -5):
        path = str(tmp_path / str(weight) / "model.onnx")
        export_lexicon_to_onnx(lexicon_df.withColumn("weight", lit(weight)), path)
        scorers[weight] = OnnxScorer(spark, path, tokenizer)
    texts_df = spark.createDataFrame([("good",)], "text string")
    for weight, scorer in scorers.items():
        assert_rows_equal(scorer.score(texts_df).select("pos_logit"), [(3.0 * weight,)])
