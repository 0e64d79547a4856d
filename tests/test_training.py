"""Tests for review CSV I/O, training batches and classifiers."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from renown.models.classifier import TextClassifier
from renown.models.epochs import compute_training_curve
from renown.models.lexicon import LexiconScorer
from renown.operators.reviews import (
    build_labelled_examples,
    assign_shuffled_batches,
    with_review_ids,
)
from renown.plans.training import (
    learn_weights,
    select_classifier,
    train_classifier,
    get_rejected_review_table,
)
from renown.queries import shared_sql, training
from renown.sources.review_csv import read_review_csv, write_review_csv
from renown.sources.tables import read_table
from tests.brute_force import is_blank, read_valid_reviews, words
from tests.support import (
    assert_rows_equal,
    make_table,
    run_sql,
    override_session_settings,
    read_table_rows,
)


def with_flipped_held_out_labels(reviews_df):
    polarity = col("polarity")
    flipped = when((col("review_id") % 5 == 0) & polarity.isin(1, 2), 3 - polarity)
    return reviews_df.withColumn("polarity", flipped.otherwise(polarity))


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_text(spark, tmp_path, header):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        'a","b',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#",
        "\r",
        "\n",
        "\r\n",
    ]
    texts += [
        " x\r\ny\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}é 音 \U0001f44d",
        "\0",
        "x" * 50_000,
    ]
    rows = [(n, n % 3 or None, text, text) for n, text in enumerate(texts)]
    path = str(tmp_path / "csv")
    write_review_csv(
        make_table(spark, "labelled_reviews", rows).repartition(3), path, header
    )
    expected = [(polarity, text or None, text or None) for _, polarity, text, _ in rows]
    assert_rows_equal(read_review_csv(spark, path, header), expected)


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "reviews.csv").write_bytes(
        b'a,b,c\r\n1,plain,"two\nlines"\r\n2,,last\r\n'
    )
    reviews_df = read_review_csv(spark, str(tmp_path), header=True, line_end="\r\n")
    assert_rows_equal(reviews_df, [(1, "plain", "two\nlines"), (2, None, "last")])


def test_duplicate_reviews_get_unique_ids_in_same_split(spark):
    reviews_df = spark.range(300).selectExpr(
        "1 AS polarity", "'text ' || id % 30 AS reviews"
    )
    examples = build_labelled_examples(with_review_ids(reviews_df)).collect()
    assert len({row.review_id for row in examples}) == 300
    assert len({(row.text, row.held_out) for row in examples}) == 30
    assert {row.held_out for row in examples} == {False, True}


def test_batches_are_full_and_shuffled(spark, sample_dir):
    pdf = training.training_batches(spark, sample_dir).toPandas()
    assert sorted(pdf.review_id) == sorted(
        row["review_id"] for row in read_valid_reviews(sample_dir)
    )
    assert sorted(zip(pdf.batch_no, pdf.slot)) == [
        divmod(n, 32) for n in range(len(pdf))
    ]
    assert pdf.rank().corr().batch_no[["review_id", "label"]].abs().max() < 0.2


def test_batch_assignment_depends_only_on_seed(spark, odd_dir):
    examples_df = build_labelled_examples(
        read_table(spark, odd_dir, "labelled_reviews")
    )
    baseline = assign_shuffled_batches(examples_df, seed=1).collect()
    assert_rows_equal(
        assign_shuffled_batches(examples_df.repartition(7), seed=1), baseline
    )
    assert set(assign_shuffled_batches(examples_df, seed=2).collect()) != set(baseline)


def test_training_reports_metrics_without_leaking_held_out_labels(
    spark, sample_dir, tmp_path
):
    rows = training.train_sentiment(spark, sample_dir).collect()
    accuracy = np.mean([row.prediction == row.label for row in rows if row.held_out])
    assert accuracy >= 0.75
    assert len(rows) == len(read_valid_reviews(sample_dir))
    assert all(row.held_out == (row.review_id % 5 == 0) for row in rows)
    assert all(row.prediction == (row.probability > 0.5) for row in rows)

    reviews_df = with_flipped_held_out_labels(
        read_table(spark, sample_dir, "labelled_reviews")
    )
    report = train_classifier(reviews_df, str(tmp_path))
    expected = [(row.review_id, row.probability) for row in rows]
    assert_rows_equal(report.predictions.select("review_id", "probability"), expected)
    assert [row.held_out for row in report.metrics] == [False, True]
    assert report.metrics[1].accuracy == pytest.approx(1 - accuracy)
    assert {0, 1} <= {row.label for row in report.balance}
    assert get_rejected_review_table(
        spark, str(tmp_path)
    ).read().count() == reviews_df.count() - len(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, 2, None, "\U0001f44d")], [(1, 1, None, "bad")]]
)
def test_classifier_fits_on_empty_or_single_row_input(spark, rows):
    examples_df = build_labelled_examples(make_table(spark, "labelled_reviews", rows))
    texts_df = spark.createDataFrame([("bad",), (" ",)], "text string")
    predictions = dict(
        TextClassifier.fit(examples_df)
        .score(texts_df)
        .select("text", "sentiment")
        .collect()
    )
    assert predictions["bad"] in (0, 1) and predictions[" "] is None


def test_model_round_trip_preserves_predictions(spark, tables_dir):
    texts = {
        row["review_id"]: row["reviews"]
        for row in read_table_rows(tables_dir, "labelled_reviews")
    }
    rows = training.model_roundtrip(spark, tables_dir).collect()
    assert sorted(row.review_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.agrees and row.prediction_before == row.prediction_after
        assert (row.prediction_after is None) == is_blank(texts[row.review_id])


def test_reloaded_model_meets_accuracy_threshold(spark, sample_dir):
    predictions = {
        row[0]: row[2] for row in training.model_roundtrip(spark, sample_dir).collect()
    }
    is_correct = [
        predictions[row["review_id"]] == row["polarity"] - 1
        for row in read_valid_reviews(sample_dir)
    ]
    assert len(is_correct) >= 500 and np.mean(is_correct) >= 0.7


@pytest.mark.parametrize("recipe", ["bayes", "bayes-pairs"])
def test_single_occurrence_token_affects_probability(spark, recipe):
    rows = [("the phone", i % 2) for i in range(40)] + [("superb", 1), ("dire", 0)]
    examples_df = spark.createDataFrame(rows, "text string, label int")
    scored_df = TextClassifier.fit(examples_df, recipe).score(
        examples_df.where("text <> 'the phone'")
    )
    assert_rows_equal(
        scored_df.select("text", "probability"), [("superb", 4 / 7), ("dire", 3 / 7)]
    )


def test_model_selection_saves_best_candidate(spark, sample_dir, tmp_path):
    reviews_df = read_table(spark, sample_dir, "labelled_reviews")
    candidates = select_classifier(reviews_df, str(tmp_path)).collect()
    best = max(candidates, key=lambda row: (row.correct, -row.candidate))
    assert [row for row in candidates if row.chosen] == [best]
    assert len({row.description for row in candidates}) == 3
    assert min(row.accuracy for row in candidates) >= 0.75
    assert best.fit_rows + best.held_out_rows == len(read_valid_reviews(sample_dir))
    scored_df = TextClassifier.load(spark, str(tmp_path)).score(
        build_labelled_examples(reviews_df)
    )
    assert scored_df.where("held_out and sentiment = label").count() == best.correct


def test_saved_model_agrees_with_strong_lexicon_scores(spark, sample_dir):
    query = (
        f"WITH {shared_sql.LATEST_RUN_CTE}, {shared_sql.scored('latest')} "
        "SELECT product, seq, text, country, score FROM scored"
    )
    scores = {
        tuple(comment): score for *comment, score in run_sql(sample_dir, query)[1]
    }
    predictions = {
        row[:4]: row[4]
        for row in training.saved_model_scoring(spark, sample_dir).collect()
    }
    assert predictions.keys() == scores.keys()
    assert all(
        (predictions[comment] is None) == (score is None)
        for comment, score in scores.items()
    )
    strong_scores = {
        comment: score for comment, score in scores.items() if abs(score or 0) >= 5
    }
    assert (
        np.mean(
            [
                predictions[comment] == (score > 0)
                for comment, score in strong_scores.items()
            ]
        )
        >= 0.75
    )


def test_loss_decreases_over_epochs(spark, sample_dir):
    curve = sorted(training.training_curve(spark, sample_dir).collect())
    split_counts = Counter(
        row["review_id"] % 5 == 0 for row in read_valid_reviews(sample_dir)
    )
    assert [point.epoch_no for point in curve] == list(range(1, 31))
    assert {point[1:3] for point in curve} == {
        (split_counts[False], split_counts[True])
    }
    assert 0 < curve[-1].mean_loss < curve[0].mean_loss < np.log(2)
    assert curve[-1].held_out_accuracy >= 0.75


def test_training_curve_is_independent_of_partition_count(spark, sample_dir):
    examples_df = build_labelled_examples(
        read_table(spark, sample_dir, "labelled_reviews")
    )
    expected = compute_training_curve(examples_df.repartition(1), epochs=3).collect()
    with override_session_settings(spark, {"spark.sql.files.minPartitionNum": "16"}):
        assert_rows_equal(
            compute_training_curve(examples_df.repartition(16), epochs=3), expected
        )


def test_training_loss_is_independent_of_held_out_reviews(spark, odd_dir):
    reviews_df = read_table(spark, odd_dir, "labelled_reviews")
    baseline_df, flipped_df, held_out_only_df = (
        compute_training_curve(build_labelled_examples(df), epochs=2).select(
            "epoch_no", "mean_loss"
        )
        for df in (
            reviews_df,
            with_flipped_held_out_labels(reviews_df),
            reviews_df.where("review_id%5=0"),
        )
    )
    assert_rows_equal(flipped_df, baseline_df.collect())
    assert_rows_equal(held_out_only_df, [(1, None), (2, None)])


def optimum_distance_bound(weights: dict[str, float], reviews: list[dict]) -> float:
    """Return an upper bound on the distance to the optimum: gradient norm / minimum curvature."""
    gradient = Counter({token: 0.01 * weight for token, weight in weights.items()})
    for review in reviews:
        tokens = [word for word in words(review["reviews"]) if word in weights]
        error = (1 + np.tanh(sum(map(weights.get, tokens)) / 2)) / 2 - (
            review["polarity"] - 1
        )
        for token in tokens:
            gradient[token] += error / len(reviews)
    return np.linalg.norm(list(gradient.values())) / 0.01


def test_learned_weights_are_optimal(spark, tables_dir):
    reviews = read_valid_reviews(tables_dir)
    tokens = {row["token"] for row in read_table_rows(tables_dir, "lexicon")}
    doc_freqs = Counter(
        word for row in reviews for word in tokens.intersection(words(row["reviews"]))
    )
    rows = training.fit_term_weights(spark, tables_dir).collect()
    assert {row.token: row.review_count for row in rows} == doc_freqs
    assert (
        optimum_distance_bound({row.token: row.weight for row in rows}, reviews) < 0.01
    )


@pytest.mark.parametrize("texts", [["good"], ["good phone", "good glass", "good"]])
def test_learns_usable_weight_for_token_in_every_review(
    spark, odd_dir, tmp_path, texts
):
    reviews_df = make_table(
        spark, "labelled_reviews", [(n, 2, None, t) for n, t in enumerate(texts)]
    )
    weights_df = learn_weights(
        reviews_df, read_table(spark, odd_dir, "lexicon"), str(tmp_path)
    )
    learned_weights = {row.token: row.weight for row in weights_df.collect()}
    assert (
        optimum_distance_bound(
            learned_weights, [row.asDict() for row in reviews_df.collect()]
        )
        < 0.01
    )
    scored_df = LexiconScorer(weights_df).score(
        spark.createDataFrame([("Good good",)], "text string")
    )
    assert_rows_equal(scored_df, [("Good good", 2 * learned_weights["good"], 1)])
