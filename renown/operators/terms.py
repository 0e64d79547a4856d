"""Term and phrase frequencies for word clouds.

A word and its plural share a ``stem``, the word without a single trailing ``s``. Grouping by stem
merges the two in one aggregation, and the displayed ``term`` is the singular if it occurs.

Nearly every bigram occurs once per product, so a bigram table is many times larger than the source
text. Phrase and word cloud jobs therefore partition by product and count within each task.
Oversized products are salted into slices. Their partial counts are summed in one shuffle, and
only candidate phrases are joined with the product's full set of terms.

Computing product sizes and partitioning the texts takes up to three passes. With ``reread``, each
pass rescans the input, which suits a stored table. Otherwise the texts are materialized once
to scratch storage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    arrays_zip,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    split,
    struct,
    when,
)

from renown.functions.compute_once import with_computed_columns
from renown.functions.corpus_counts import (
    compute_cloud_terms,
    compute_packed_cloud_terms,
    count_phrases,
    compute_shard_counts,
)
from renown.functions.text import tokenize_for_word_cloud, looks_plural, singularize
from renown.operators.groups import get_top_n_per_group
from renown.operators.joins import lookup_join
from renown.sources.scratch import materialize

CLOUD_SIZE = 200
PHRASE_THRESHOLD = 30.0
# Target average comment bytes per task, and the size above which a product is split across tasks.
TASK_BYTES = 8 << 20
WHOLE_PRODUCT_BYTES = 4 << 20
MAX_INLINE_STOPS = 100_000
# Few terms exceed this frequency, so they are looked up for every bigram.
RARE_FREQUENCY = 256
# Broadcast size limit for those terms. Less frequent terms that do not fit are treated as rare.
COMMON_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 48
_SLICES_PER_TASK = 16
_BATCH_ROWS = 10_000
_ROUNDING_MARGIN = 0.01
_PARTIAL_COUNT_COLUMNS = ("frequency", "first_seen", "second_seen")
_BIGRAM_SIDES = (("stem", "first"), ("next_stem", "second"))
_SHARD_SCHEMA = (
    "shard bigint, word string, next_word string, "
    "frequency array<int>, first_seen array<int>, second_seen array<int>"
)
_BIGRAM_SCHEMA = "phrase string, frequency bigint, first_count bigint, second_count bigint, word_total bigint"
_CLOUD_SCHEMA = "term string, term_rank int, frequency bigint, weight double"
_CLOUD_METRIC_COLUMNS = ("term_rank", "frequency", "weight")
_PACKED_CLOUD_SCHEMA = (
    "term string, term_rank array<int>, frequency array<bigint>, weight array<double>"
)


def get_stop_words(lexicon: DataFrame) -> DataFrame:
    """Return the lexicon's stop words in a ``word`` column."""
    return lexicon.filter("stop_word").select(col("token").alias("word"))


def extract_cloud_words(
    comments: DataFrame, stop_words: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Tokenize comments into one row per ``word`` occurrence, excluding stop words."""
    tokens = comments.select(
        *keys, explode(tokenize_for_word_cloud(col("text"))).alias("word")
    )
    return lookup_join(tokens, stop_words, ["word"], "left_anti")


def _display_term(has_singular: Column) -> Column:
    return when(has_singular, col("stem")).otherwise(concat("stem", lit("s")))


def term_counts(
    comments: DataFrame, stop_words: DataFrame, keys: Sequence[str] = ("product",)
) -> DataFrame:
    """Return each ``stem`` with its ``term`` and ``frequency`` per corpus, grouped by ``keys``."""
    word = col("word")
    return (
        extract_cloud_words(comments, stop_words, keys)
        .select(
            *keys,
            singularize(word).alias("stem"),
            (~looks_plural(word)).alias("is_singular"),
        )
        .groupBy(*keys, "stem")
        .agg(
            _display_term(bool_or("is_singular")).alias("term"),
            F.count("*").alias("frequency"),
        )
    )


def _emit_partial_counts(comments: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Emit a partial count of one for each unigram and bigram occurrence."""
    tokenized = with_computed_columns(
        comments.select("product", "text"), word=tokenize_for_word_cloud(col("text"))
    )
    shifted_words = F.slice("word", 2, array_size("word")).alias("next_word")
    tokens = tokenized.select("product", inline(arrays_zip("word", shifted_words)))
    next_stop_words = stop_words.distinct().select(
        col("word").alias("next_word"), lit(1).alias("stop")
    )
    filtered = lookup_join(
        lookup_join(tokens, stop_words, ["word"], "left_anti"),
        next_stop_words,
        ["next_word"],
        "left",
    )

    next_word = col("next_word")
    unigram_marker = array(lit(""))
    has_bigram = next_word.isNotNull() & col("stop").isNull()
    next_words = when(has_bigram, array_append(unigram_marker, next_word)).otherwise(
        unigram_marker
    )
    ngrams = filtered.select("product", "word", explode(next_words).alias("next_word"))
    return ngrams.withColumns(
        {"shard": lit(0), **dict.fromkeys(_PARTIAL_COUNT_COLUMNS, lit(1))}
    )


def count_terms_and_bigrams(partial_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-product ``term_counts`` and (``stem``, ``next_stem``) bigram counts.

    Both come from a single aggregation of the partial counts, in which unigrams have an empty
    ``next_word``. ``first_seen`` and ``second_seen`` count a bigram's words only in the slices
    that contain the bigram, so they are lower bounds on the word frequencies.
    """
    word = col("word")
    next_word = col("next_word")
    is_bigram = col("is_pair") == 1
    term = when(~is_bigram, _display_term(bool_or(~looks_plural(word)))).alias("term")
    counts = (
        partial_counts.withColumns(
            {"stem": singularize(word), "next_stem": singularize(next_word)}
        )
        .withColumn("is_pair", (next_word != "").cast("int"))
        .groupBy("is_pair", "product", "shard", "stem", "next_stem")
        .agg(term, *[F.sum(name).alias(name) for name in _PARTIAL_COUNT_COLUMNS])
    )
    materialized = materialize(
        counts.drop("shard"), "term-counts", partition_by=["is_pair"]
    )
    return (
        materialized.filter(~is_bigram).select("product", "stem", "term", "frequency"),
        materialized.filter(is_bigram).select(
            "product", "stem", "next_stem", *_PARTIAL_COUNT_COLUMNS
        ),
    )


def likelihood_ratio(
    bigram_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute Dunning's (1993) log-likelihood ratio, or null for an invalid contingency table."""
    k, a, b, n = (
        count.cast("double")
        for count in (bigram_count, first_count, second_count, total)
    )
    cells = [
        (k, a, b),
        (a - k, a, n - b),
        (b - k, n - a, b),
        (n - a - b + k, n - a, n - b),
    ]
    terms = [
        when(
            observed > 0, observed * log(observed * n / (row_total * col_total))
        ).otherwise(0.0)
        for observed, row_total, col_total in cells
    ]
    return when(least(*[observed for observed, _, _ in cells]) >= 0, 2 * sum(terms))


def _likelihood_ratio_upper_bound(
    bigram_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute a cheap upper bound on ``likelihood_ratio`` using ln(x) <= x - 1 in three cells."""
    k, a, b, n = (
        count.cast("double")
        for count in (bigram_count, first_count, second_count, total)
    )
    expected = a * b / n
    other_cells = F.pow(k - expected, 2) * (n / a + n / b + 1) / (n - a - b)
    upper_bound = 2 * (k * log(k / expected) - k + expected + other_cells)
    return when(a + b < n, upper_bound).otherwise(math.inf)


def text_size_agg() -> Column:
    """Sum the bytes of comments with non-null text as ``size``; null if there are none."""
    row_bytes = octet_length(concat_ws(" ", "product", "text"))
    return F.sum(when(col("text").isNotNull(), row_bytes)).alias("size")


def _partition_texts(
    comments: DataFrame, reread: bool, sizes: DataFrame | None
) -> tuple[DataFrame, DataFrame | None, int]:
    """Partition texts by product, salting large products into slices.

    Return the small products' texts, the large products' slices (or None) and their task count.
    The task count scales with the input size, so the data per task does not grow with it.
    """
    product = col("product")
    size = col("size")
    is_large = col("is_large")
    texts = comments.select(product, "text").dropna(subset="text")
    if not reread:
        texts = materialize(texts, "texts")
    if sizes is None:
        sizes = texts.groupBy(product).agg(text_size_agg())
    else:
        sizes = (
            sizes.filter(size.isNotNull())
            .groupBy(product)
            .agg(F.sum(size).alias("size"))
        )
    sizes = sizes.withColumn(
        "is_large", (size > WHOLE_PRODUCT_BYTES) | product.isNull()
    )
    sizes = materialize(sizes, "text-sizes")
    bytes_by_class = dict(sizes.groupBy(is_large).agg(F.sum(size)).collect())
    parallelism = comments.sparkSession.sparkContext.defaultParallelism
    num_small_tasks, num_large_tasks = (
        max(parallelism, math.ceil(bytes_by_class.get(size_class, 0) / TASK_BYTES))
        for size_class in (False, True)
    )
    if True not in bytes_by_class:
        return texts.repartition(num_small_tasks, product), None, 0

    flagged = lookup_join(
        texts, materialize(sizes.filter(is_large), "large"), ["product"], "left"
    )
    is_small = is_large.isNull() & product.isNotNull()
    size_fraction = coalesce(size / bytes_by_class[True], lit(1))
    num_slices = ceil(size_fraction * _SLICES_PER_TASK * num_large_tasks)
    salt = (monotonically_increasing_id() % num_slices).alias("slice")
    salted = flagged.filter(~is_small).select(
        product, "text", salt, num_slices.alias("slices")
    )
    return (
        flagged.filter(is_small)
        .select(product, "text")
        .repartition(num_small_tasks, product),
        salted.repartition(num_large_tasks, product, "slice").drop("slice"),
        num_large_tasks,
    )


def _aggregate_per_product(
    comments: DataFrame,
    stop_words: DataFrame,
    aggregate_local: Callable[[pa.Table, list[str]], pa.Table],
    aggregate_distributed: Callable[[DataFrame], DataFrame],
    schema: str,
    reread: bool,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Aggregate comments per product, returning ``product`` and the columns in ``schema``.

    Products that fit in one task use ``aggregate_local``. The rest use ``aggregate_distributed``,
    which receives partial counts. If there are too many stop words to send to each task, all
    products use the distributed path.
    """
    stop_word_list = [row.word for row in stop_words.take(MAX_INLINE_STOPS + 1)]
    if len(stop_word_list) > MAX_INLINE_STOPS:
        return aggregate_distributed(_emit_partial_counts(comments, stop_words))

    def map_partitions(
        texts: DataFrame, count_fn: Callable[..., pa.Table], output_schema: str
    ) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                counts = count_fn(pa.Table.from_batches(batches), stop_word_list)
                yield from counts.to_batches(_BATCH_ROWS)

        tokenized = texts.withColumn(
            "words", tokenize_for_word_cloud(col("text"))
        ).drop("text")
        return tokenized.mapInArrow(
            count_partition, f"product {dict(texts.dtypes)['product']}, {output_schema}"
        )

    small_texts, large_texts, num_large_tasks = _partition_texts(
        comments, reread, sizes
    )
    small_results = map_partitions(small_texts, aggregate_local, schema)
    if large_texts is None:
        return small_results
    packed = map_partitions(large_texts, compute_shard_counts, _SHARD_SCHEMA)
    words = [split(name, " ").alias(name) for name in ("word", "next_word")]
    partial_counts = packed.repartition(num_large_tasks, "product", "shard").select(
        "product", "shard", inline(arrays_zip(*words, *_PARTIAL_COUNT_COLUMNS))
    )
    return small_results.unionByName(aggregate_distributed(partial_counts))


def _find_rare_frequency_threshold(terms: DataFrame) -> int:
    """Find the lowest frequency >= ``RARE_FREQUENCY`` above which terms fit in ``COMMON_BYTES``.

    The driver collects one row per distinct frequency, which is fewer than sqrt(2n) for n words.
    """
    row_bytes = octet_length(concat_ws(" ", "product", "stem")) + _ROW_OVERHEAD_BYTES
    by_frequency = terms.filter(col("frequency") > RARE_FREQUENCY).groupBy("frequency")
    remaining_bytes = COMMON_BYTES
    for frequency, size in sorted(
        by_frequency.agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return frequency
    return RARE_FREQUENCY


def _filter_candidate_phrases(
    bigrams: DataFrame, terms: DataFrame, threshold: float
) -> DataFrame:
    """Keep bigrams that could score above ``threshold``, using bounds for rare word frequencies.

    As its word frequencies increase, a bigram's score falls until its count equals the expected
    count, then rises. The maximum is therefore at either both lower bounds or both upper bounds.
    """
    rare_threshold = _find_rare_frequency_threshold(terms)
    common_terms = broadcast(
        terms.filter(col("frequency") > rare_threshold).drop("term")
    )
    joined = bigrams
    lower_bounds = []
    upper_bounds = []
    for stem, side in _BIGRAM_SIDES:
        joined = lookup_join(
            joined, common_terms.toDF("product", stem, side), ["product", stem], "left"
        )
        lower_bounds.append(coalesce(side, f"{side}_seen"))
        upper_bounds.append(coalesce(side, lit(rare_threshold)))
    bigram_count = col("frequency")
    total = col("word_total")
    max_score = greatest(
        *[
            _likelihood_ratio_upper_bound(bigram_count, *counts, total)
            for counts in (lower_bounds, upper_bounds)
        ]
    )
    candidates = joined.filter(max_score > threshold - _ROUNDING_MARGIN)
    return candidates.select("product", "stem", "next_stem", bigram_count, total)


def _get_terms_and_candidate_bigrams(
    partial_counts: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the term counts, and each candidate ``phrase`` with the counts needed to score it."""
    terms, bigrams = count_terms_and_bigrams(partial_counts)
    # Materialize the lookup tables separately so each has its own size estimate. If they are
    # small, the joins avoid shuffling the bigrams.
    terms = materialize(terms, "terms")
    totals = terms.groupBy("product").agg(F.sum("frequency").alias("word_total"))
    bigrams = lookup_join(bigrams, materialize(totals, "corpora"), ["product"])
    bigrams = _filter_candidate_phrases(bigrams, terms, threshold)
    for stem, side in _BIGRAM_SIDES:
        side_counts = terms.toDF("product", stem, side, f"{side}_count")
        bigrams = lookup_join(bigrams, side_counts, ["product", stem])
    return terms.drop("stem"), bigrams.select(
        "product",
        concat_ws(" ", "first", "second").alias("phrase"),
        "frequency",
        "first_count",
        "second_count",
        "word_total",
    )


def _select_phrases(bigrams: DataFrame, threshold: float) -> DataFrame:
    counts = map(col, ("frequency", "first_count", "second_count", "word_total"))
    score = likelihood_ratio(*counts).alias("score")
    return bigrams.select("product", "phrase", "frequency", score).filter(
        col("score") > threshold
    )


def find_collocations(
    comments: DataFrame,
    stop_words: DataFrame,
    threshold: float = PHRASE_THRESHOLD,
    reread: bool = False,
) -> DataFrame:
    """Return each product's bigrams with a likelihood ratio above ``threshold``."""

    def aggregate_distributed(partial_counts: DataFrame) -> DataFrame:
        _, bigrams = _get_terms_and_candidate_bigrams(partial_counts, threshold)
        return bigrams

    aggregate_local = partial(count_phrases, threshold=threshold)
    bigrams = _aggregate_per_product(
        comments,
        stop_words,
        aggregate_local,
        aggregate_distributed,
        _BIGRAM_SCHEMA,
        reread,
    )
    return _select_phrases(bigrams, threshold)


def rank_terms(
    counts: DataFrame, keys: Sequence[str] = ("product",), size: int = CLOUD_SIZE
) -> DataFrame:
    """Return the top ``size`` terms per corpus, with ``weight`` relative to the most frequent."""
    ranked = get_top_n_per_group(
        counts, keys, [desc("frequency"), "term"], size, "term_rank"
    )
    weight = col("frequency") / F.max("frequency").over(Window.partitionBy(*keys))
    return ranked.select(
        *keys, "term", "term_rank", "frequency", weight.alias("weight")
    )


def _pack_clouds(ranked: DataFrame) -> DataFrame:
    entries = sort_array(collect_list(struct(*_CLOUD_METRIC_COLUMNS, "term")))
    metrics = [entries[name].alias(name) for name in _CLOUD_METRIC_COLUMNS]
    return ranked.groupBy("product").agg(
        array_join(entries["term"], ",").alias("term"), *metrics
    )


def unpack_cloud_entries(packed: Column) -> Column:
    """Convert a struct of packed ``build_word_cloud`` columns to an array of per-term structs."""
    metrics = [packed[name].alias(name) for name in _CLOUD_METRIC_COLUMNS]
    return arrays_zip(split(packed["term"], ",").alias("term"), *metrics)


def build_word_cloud(
    comments: DataFrame,
    stop_words: DataFrame,
    size: int = CLOUD_SIZE,
    threshold: float = PHRASE_THRESHOLD,
    packed: bool = False,
    reread: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return each product's most frequent words and phrases.

    A phrase's count is subtracted from the counts of its words. With ``packed``, each cloud is a
    single row, which is cheaper to shuffle; see ``unpack_cloud_entries``. Pass full or partial
    per-product ``text_size_agg`` results as ``sizes`` to save a scan.
    """

    def aggregate_distributed(partial_counts: DataFrame) -> DataFrame:
        terms, bigrams = _get_terms_and_candidate_bigrams(partial_counts, threshold)
        phrases = materialize(
            _select_phrases(bigrams, threshold).drop("score"), "phrases"
        )
        phrase_words = phrases.withColumn("term", explode(split("phrase", " ")))
        phrase_word_counts = phrase_words.groupBy("product", "term").agg(
            F.sum("frequency").alias("in_phrases")
        )
        adjusted_frequency = (col("frequency") - coalesce("in_phrases", lit(0))).alias(
            "frequency"
        )
        joined = lookup_join(terms, phrase_word_counts, ["product", "term"], "left")
        unigrams = joined.select("product", "term", adjusted_frequency).filter(
            col("frequency") > 0
        )
        ranked = rank_terms(unigrams.union(phrases), size=size)
        return _pack_clouds(ranked) if packed else ranked

    aggregate_local = partial(
        compute_packed_cloud_terms if packed else compute_cloud_terms,
        size=size,
        threshold=threshold,
    )
    schema = _PACKED_CLOUD_SCHEMA if packed else _CLOUD_SCHEMA
    return _aggregate_per_product(
        comments,
        stop_words,
        aggregate_local,
        aggregate_distributed,
        schema,
        reread,
        sizes,
    )
