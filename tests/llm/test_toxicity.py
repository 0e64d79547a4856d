"""Test fuzzy matching, context windows and model training. The insults are synthetic test data."""

from __future__ import annotations

import zlib
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from renown.llm import queries
from renown.llm.fuzzy_terms import FuzzyTermMatcher, max_edit_distance
from renown.llm.toxicity import LexiconMatcher, ToxicityModel, fit_toxicity
from tests.llm.corpus import documents, make_df, make_edge_case_documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan, read_table_rows

MODEL = ToxicityModel(
    {"idiot": 1.0, "nincompoop": 1.0, "oaf": 1.0}, frozenset(["idiom"])
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


@cache
def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.sets(st.text("ab", min_size=1, max_size=12), max_size=12),
    st.lists(st.text("abé", max_size=13), min_size=10),
)
def test_fuzzy_matcher_agrees_with_brute_force_edit_distance(terms, words):
    matcher = FuzzyTermMatcher(terms)
    for word in [*words, *(term[1:] + "a" for term in terms)]:
        distances = [(edit_distance(word, term), term) for term in terms]
        candidates = [
            (edits, term)
            for edits, term in distances
            if edits <= max_edit_distance(term)
        ]
        assert matcher.nearest(word) == min(candidates, default=None)


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr("renown.llm.fuzzy_terms.MAX_STATES", 2)
    matcher = FuzzyTermMatcher(MODEL.terms)
    matches = [
        matcher.nearest(word) for word in ("1d10t", "oak", "nincompop", "idiots")
    ]
    assert matches == [(0, "idiot"), None, (1, "nincompoop"), (1, "idiot")]


def test_direct_abuse_scores_higher_than_mentions_and_quotations():
    texts = [
        "you idiot",
        "what an idiot",
        "what an id*ot",
        "never an idiot",
        'a sign read "idiot"',
    ]
    strengths = [
        LexiconMatcher(MODEL.terms, MODEL.harmless).find(text)[1] for text in texts
    ]
    assert strengths == sorted(set(strengths), reverse=True) and strengths[-1] > 0


def test_flags_misspelt_abuse_but_not_mentions(spark):
    expected_labels = {
        "You IDIOT!": 1,
        "you idi0t": 1,
        "you are a ninkompoop and an idiott": 1,
        'a 5" nail, you idiot': 1,
        "The note read “you idiot” in red ink.": 0,
        "In older dictionaries the word idiot has a quite different and harmless sense.": 0,
        "that is an idiom about an oak": 0,
    }
    scored_df = MODEL.score(documents(spark, enumerate(expected_labels)))
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"), enumerate(expected_labels.values())
    )


def test_sparse_matches_do_not_flag_long_document(spark):
    text = f"{generate_text(1, 500)} idiots " * 100
    assert_rows_equal(
        MODEL.score(documents(spark, [(1, text)])).select("predicted"), [(0,)]
    )


def test_scores_each_edge_case_row_once_without_shuffle(spark):
    toxic_rows = [(None, "you idiot"), (1, generate_text(1, 70_000) + " you idiot" * 9)]
    docs_df = documents(spark, make_edge_case_documents() + toxic_rows)
    scored_df = MODEL.score(docs_df)
    expected = [(doc_id, 0) for doc_id, _ in make_edge_case_documents()] + [
        (None, 1),
        (1, 1),
    ]
    assert_rows_equal(
        scored_df.filter("score BETWEEN 0 AND 1").select("doc_id", "predicted"),
        expected,
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    assert_rows_equal(
        MODEL.drop_toxic(docs_df),
        documents(spark, make_edge_case_documents()).collect(),
    )
    assert MODEL.score(documents(spark, [])).isEmpty()


def test_fit_learns_toxic_terms_and_ignores_other_words_in_duplicated_text(spark):
    rows = [
        (n, generate_text(n, 30) + (" grumpo" if n % 5 == 0 else " grumpy"))
        for n in range(200)
    ]
    rows += [
        (n, "grumpo " + " ".join(f"rare{k}" for k in range(50)))
        for n in range(200, 260)
    ]
    labels = [(n, int("grumpo" in text)) for n, text in rows]
    labels += [(0, 1), (1, 1), (2, None), (3, 7), (None, 1), (900, 1), (5_000, 1)]
    model = fit_toxicity(
        documents(spark, rows + make_edge_case_documents()),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert list(model.terms) == ["grumpo"] and "grumpy" in model.harmless
    unseen_df = documents(
        spark, enumerate(["a grumpo", "grumppo", "a grumpy cat", "rare7 rare8"])
    )
    assert_rows_equal(
        model.score(unseen_df).select("doc_id", "predicted"), enumerate([1, 1, 0, 0])
    )


def test_fit_learns_rare_term_cooccurring_with_four_frequent_terms(spark, monkeypatch):
    term_groups = ["grumpo blarg snork wibbet", "dratch flonk zurble quaggo"]
    rows = [(n, term_groups[n % 2] + (" plonkus" if n < 10 else "")) for n in range(40)]
    rows += enumerate(" ".join(term_groups).split(), start=40)
    rows += [(n, generate_text(n, 20)) for n in range(48, 90)]
    docs_df = documents(spark, rows)
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n < 48)) for n, _ in rows])
    model = fit_toxicity(docs_df, labels_df)
    assert set(model.terms) == {*" ".join(term_groups).split(), "plonkus"}
    monkeypatch.setattr("renown.llm.toxicity.MAX_LEXICON_WORDS", 8)
    with pytest.raises(ValueError, match="at most 8 words"):
        fit_toxicity(docs_df, labels_df)


@pytest.mark.parametrize("rows", [[], [(1, "grumpo"), (2, "grumpo")]])
def test_fit_returns_empty_model_with_too_few_examples(spark, rows):
    labels_df = make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id, _ in rows])
    assert fit_toxicity(
        documents(spark, rows), labels_df, max_examples=1
    ) == ToxicityModel({})


def test_held_out_labels_are_predicted_but_excluded_from_training(
    spark, sample_dir, tmp_path
):
    folder = str(Path(sample_dir).with_name("sf0.1"))
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, folder).collect()
    }
    assert len(scores) == len(read_table_rows(folder, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in scores.items()
    )
    held_out = [
        row
        for row in read_table_rows(folder, "labels")
        if scores[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in held_out if scores[row["doc_id"]].predicted}
    assert len(toxic_ids & flagged_ids) >= 0.9 * len(toxic_ids | flagged_ids)

    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = queries.read_documents(spark, sample_dir)
    base_model = queries.toxicity_model(spark, sample_dir, docs_df)
    flipped_model = queries.toxicity_model(spark, str(tmp_path), docs_df)
    assert (
        base_model.terms == flipped_model.terms
        and base_model.curve == pytest.approx(flipped_model.curve)
    )
