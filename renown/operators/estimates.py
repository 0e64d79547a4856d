"""Estimates with known error bounds, from mergeable sketches, histograms and seeded samples.

For a large group, every task builds a partial sketch. These are merged in two stages so that no
single task has to merge all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from renown.functions.text import has_text
from renown.models.scorer import Scorer
from renown.models.tokenizer import Tokenizer
from renown.operators.groups import get_top_n_per_group
from renown.operators.records import DEFAULT_COMMENT_LIMIT, filter_to_latest_runs
from renown.operators.reports import filter_to_known_countries
from renown.operators.terms import CLOUD_SIZE, extract_cloud_words
from renown.sources.scratch import materialize

# 2 ** 15 registers give a standard error of 0.6%, and small sets are counted almost exactly.
_DISTINCT_SKETCH_BITS = 15
# This many counters keep each count's error below 1/30,000 of the total word count.
_MAX_TRACKED_WORDS = 65_536
_SKETCH_SLOTS_PER_TERM = 8
_TASKS_PER_MERGE = 512
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / _TASKS_PER_MERGE)


def estimate_distinct_comments(comments: DataFrame) -> DataFrame:
    """Return each product's row count and approximate count of distinct text/timestamp pairs."""
    text = col("text")
    updated_at = col("updated_at")
    comment_hash = xxhash64(text.isNull(), text, updated_at.isNull(), updated_at)
    sketches = comments.groupBy("product", _merge_group_id()).agg(
        count("*").alias("total"),
        hll_sketch_agg(comment_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("product").agg(
        F.sum("total").alias("total"),
        least(estimate, F.sum("total")).alias("est_distinct"),
    )


def compute_length_quantiles(comments: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute untruncated token length quantiles and the count of over-limit texts per country.

    There are so few distinct lengths that an exact histogram is smaller than a sketch.
    """
    length = col("length")
    frequency = col("count")
    window = Window.partitionBy("country")
    cumulative_share = F.sum(frequency).over(window.orderBy(length)) / F.sum(
        frequency
    ).over(window)
    quantiles = [
        F.min(when(col("share_up_to") >= probability, length)).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    return (
        comments.filter(col("text").isNotNull())
        .select("country", tokenizer.uncut_length(col("text")).alias("length"))
        .groupBy("country", "length")
        .count()
        .withColumn("share_up_to", cumulative_share)
        .groupBy("country")
        .agg(
            F.sum(frequency).alias("text_count"),
            F.sum(when(length > tokenizer.max_length, frequency).otherwise(0)).alias(
                "over_limit"
            ),
            *quantiles,
        )
    )


def estimate_frequent_words(
    comments: DataFrame,
    stop_words: DataFrame,
    size: int = CLOUD_SIZE,
    tracked: int = _MAX_TRACKED_WORDS,
) -> DataFrame:
    """Estimate each country's ``size`` most frequent words with a fixed-size sketch.

    The sketch reports only words whose counts exceed its error bound. Any other word is so rare
    that a count of 1 is within twice that bound. If too few words are reported, the list is
    therefore padded from a fixed-size set: the lexicographically first word in each hash bucket.
    """
    sketch = call_function("approx_top_k_accumulate", col("word"), lit(tracked))
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(tracked))
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(size))
    estimates = materialize(
        extract_cloud_words(comments, stop_words, ["country"])
        .groupBy("country", _merge_group_id())
        .agg(sketch.alias("sketch"), count("*").alias("word_total"))
        .groupBy("country")
        .agg(top_k.alias("top"), F.sum("word_total").alias("word_total")),
        "sketches",
    )
    reported_total = aggregate(
        "top.count", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    is_complete = (F.size("top") == size) | (reported_total == col("word_total"))
    top_words = estimates.select("country", inline("top").alias("word", "count"))
    incomplete = estimates.filter(~is_complete)
    if not incomplete.isEmpty():
        words = extract_cloud_words(
            filter_to_known_countries(comments, incomplete), stop_words, ["country"]
        )
        bucket = pmod(xxhash64("word"), lit(_SKETCH_SLOTS_PER_TERM * size))
        fallback_words = words.groupBy("country", bucket).agg(
            F.min("word").alias("word")
        )
        candidates = top_words.union(fallback_words.select("country", "word", lit(1)))
        counts = candidates.groupBy("country", "word").agg(
            F.max("count").alias("count")
        )
        top_words = get_top_n_per_group(
            counts, ["country"], [desc("count"), "word"], size, "place"
        )
    return top_words.join(estimates.drop("top"), "country").select(
        "country",
        col("word").alias("term"),
        col("count").alias("est_frequency"),
        "word_total",
    )


def estimate_positive_shares(
    comments: DataFrame,
    scorer: Scorer,
    sample_size: int = DEFAULT_COMMENT_LIMIT,
    seed: int = 0,
) -> DataFrame:
    """Estimate the positive share of each product's latest run from a uniform sample of texts.

    ``comments`` has one row per product and ``seq``. Runs are counted and sampled before the
    latest is selected, so no join processes all of a product's rows and only the selected
    samples are scored.
    """
    run_key = ["product", "run_id"]
    is_scorable = has_text(col("text"))
    run_sizes = filter_to_latest_runs(
        comments.groupBy(*run_key).agg(count_if(is_scorable).alias("population"))
    )
    sample_hash = xxhash64(lit(seed).cast("bigint"), "product", "seq")
    texts = comments.filter(is_scorable).select(*run_key, "seq", "text")
    sample = get_top_n_per_group(
        texts, run_key, [sample_hash, "seq"], sample_size, "place"
    ).join(run_sizes, run_key)
    return (
        scorer.score(sample)
        .groupBy("product", "population")
        .agg(
            sort_array(collect_list("seq")).alias("sample_seqs"),
            avg("sentiment").alias("est_share"),
        )
    )
