"""Tests that estimates stay within their documented error bounds of the exact values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, lit, when

from renown.operators import estimates
from renown.queries import dashboard, shared_sql, topic
from renown.queries.inputs import load_lexicon_scorer, load_stop_words
from tests.brute_force import ReferenceWordPieceTokenizer
from tests.support import assert_rows_equal, get_executed_plan, run_sql, read_table_rows


def test_distinct_comments(spark, tables_dir):
    comments = defaultdict(list)
    for row in read_table_rows(tables_dir, "stored_comments"):
        comments[row["product"]].append((row["text"], row["updated_at"]))
    rows = dashboard.approx_distinct_comments(spark, tables_dir).collect()
    assert {row.product: row.total for row in rows} == {
        k: len(v) for k, v in comments.items()
    }
    for row in rows:
        exact = len(set(comments[row.product]))
        assert 1 <= row.est_distinct <= row.total
        assert abs(row.est_distinct - exact) <= max(3, 0.05 * exact)


def test_distinct_estimate_for_large_product_distinguishes_null_positions(spark):
    value = (col("id") / 2).cast("int").cast("string")
    is_odd = col("id") % 2 == 1
    comments_df = spark.range(400_000).select(
        lit("p").alias("product"),
        when(is_odd, value).alias("text"),
        when(~is_odd, value).alias("updated_at"),
    )
    estimate = (
        estimates.estimate_distinct_comments(comments_df.union(comments_df))
        .first()
        .est_distinct
    )
    assert abs(estimate / 400_000 - 1) < 0.03


def test_length_quantiles(spark, tables_dir):
    tokenizer = ReferenceWordPieceTokenizer(tables_dir)
    lengths = defaultdict(list)
    known_countries = {
        row["country"] for row in read_table_rows(tables_dir, "countries")
    }
    for row in read_table_rows(tables_dir, "stored_comments"):
        if row["text"] is not None and row["country"] in known_countries:
            lengths[row["country"]].append(len(tokenizer.pieces(row["text"])) + 2)
    rows = dashboard.approx_length_quantiles(spark, tables_dir).collect()
    assert sorted(row.country for row in rows) == sorted(lengths)
    for row in rows:
        exact = np.array(lengths[row.country])
        assert (row.text_count, row.over_limit) == (len(exact), np.sum(exact > 512))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in exact
            assert (
                np.mean(exact < value) - 0.002
                <= quantile
                <= np.mean(exact <= value) + 0.002
            )


def test_frequent_words(spark, tables_dir):
    sql = (
        f"WITH {shared_sql.term_counts('stored_comments', 'country')} "
        "SELECT country, word, count(*) "
        "FROM kept_words SEMI JOIN countries USING (country) GROUP BY ALL"
    )
    exact = defaultdict(dict)
    estimated = defaultdict(dict)
    for country, word, count in run_sql(tables_dir, sql)[1]:
        exact[country][word] = count
    for row in dashboard.approx_top_terms(spark, tables_dir).collect():
        assert row.word_total == sum(exact[row.country].values())
        estimated[row.country][row.term] = row.est_frequency
    for country, counts in exact.items():
        tolerance = math.ceil(sum(counts.values()) / 10_000)
        assert len(estimated[country]) == min(200, len(counts))
        assert all(
            abs(n - counts[word]) <= tolerance for word, n in estimated[country].items()
        )
        omitted_counts = [
            n for word, n in counts.items() if word not in estimated[country]
        ]
        assert (
            max(omitted_counts, default=0)
            <= min(map(counts.get, estimated[country])) + 2 * tolerance
        )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, odd_dir):
    text_expr = "'rare' || id || ' w' || int(pow(500, id % 1000 / 1000)) AS text"
    comments_df = spark.range(600_000).selectExpr("'Japan' AS country", text_expr)
    exact = Counter(f"w{int(500 ** (step / 1000))}" for step in range(1000))
    rows = estimates.estimate_frequent_words(
        comments_df, load_stop_words(spark, odd_dir)
    ).collect()
    assert len(rows) == 200 and {row.word_total for row in rows} == {1_200_000}
    assert all(abs(row.est_frequency - 600 * exact[row.term]) <= 120 for row in rows)
    assert {word for word, count in exact.items() if count > 1} <= {
        row.term for row in rows
    }


def test_frequent_words_with_too_few_heavy_hitters(spark, odd_dir):
    comments_df = spark.range(5_000).selectExpr(
        "'Japan' AS country", "'good w' || id AS text"
    )
    stop_words = load_stop_words(spark, odd_dir)
    result_df = estimates.estimate_frequent_words(
        comments_df, stop_words, size=3, tracked=16
    )
    counts = {
        row.term: row.est_frequency
        for row in result_df.filter("word_total = 10000").collect()
    }
    assert counts.pop("good") == 5_000 and list(counts.values()) == [1, 1]
    assert counts.keys() <= {f"w{i}" for i in range(5_000)}
    assert "partial_min(word" in get_executed_plan(
        result_df
    ) and "partial_count" not in get_executed_plan(result_df)


def test_sampled_shares(spark, tables_dir):
    sql = (
        f"WITH {shared_sql.LATEST_RUN_CTE}, {shared_sql.scored('latest')} "
        "SELECT product, seq, sentiment FROM scored WHERE sentiment IS NOT NULL"
    )
    sentiments = defaultdict(dict)
    for product, seq, sentiment in run_sql(tables_dir, sql)[1]:
        sentiments[product][seq] = sentiment
    rows = topic.sampled_reputation(spark, tables_dir).collect()
    assert {row.product: row.population for row in rows} == {
        k: len(v) for k, v in sentiments.items()
    }
    for row in rows:
        assert row.sample_seqs == sorted(set(row.sample_seqs))
        assert len(row.sample_seqs) == min(100, row.population)
        assert row.est_share == np.mean(
            [sentiments[row.product][seq] for seq in row.sample_seqs]
        )


def test_sampling_is_uniform_and_deterministic_per_seed(spark, odd_dir):
    comments_df = spark.range(50_000).selectExpr(
        "string(id % 50) AS product",
        "1 AS run_id",
        "id div 50 AS seq",
        "if(id < 15000, 'good', 'bad') AS text",
    )
    scorer = load_lexicon_scorer(spark, odd_dir)
    rows = estimates.estimate_positive_shares(comments_df, scorer, seed=1).collect()
    assert all(abs(row.est_share - 0.3) <= 0.2 for row in rows)
    assert abs(np.mean([row.est_share for row in rows]) - 0.3) < 0.03
    assert_rows_equal(
        estimates.estimate_positive_shares(comments_df.repartition(5), scorer, seed=1),
        rows,
    )
    assert sorted(
        estimates.estimate_positive_shares(comments_df, scorer, seed=2).collect()
    ) != sorted(rows)
