"""Finds copies of benchmark items in training documents, including edited and partial copies.

1. Count the benchmark's words across all documents. An item's seeds are its n-grams made of rare
   words, regardless of how many other items share them.
2. Extract the passages around candidate seeds from the documents, and join them to items on seed.
3. Align the words of each joined passage and item with Smith-Waterman.

Both corpus scans prefilter with a fixed-size Bloom filter, so tasks only emit candidate matches.
A very large benchmark raises the false positive rate but does not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_xor,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    median,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from renown.llm.alignment import MATCH, local_alignment
from renown.llm.bloom import build_bloom_filter
from renown.llm.tasks import (
    select_document_texts,
    split_text_batches,
    text_hash,
    sanitize_utf8,
)
from renown.llm.words import TokenizedTexts
from renown.operators.joins import lookup_join
from renown.session import get_shuffle_partitions
from renown.sources.scratch import materialize

_ITEMS_SCHEMA = "item_id bigint, item_words array<bigint>, ngrams array<bigint>"
_PASSAGES_SCHEMA = "doc_id bigint, text_hash bigint, first_word bigint, words array<bigint>, seeds array<bigint>"
_ALIGNMENT_SCHEMA = "struct<score: bigint, start: bigint, end: bigint>"


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark contamination in documents, ignoring case and punctuation.

    A match must score at least as high as an exact copy of a ``min_similarity`` fraction of the
    item. That threshold is clamped between ``min_words`` and ``enough_words`` words, and never
    exceeds the item's length.

    A seed is an n-gram of ``seed_words`` words. It is rare if its unigram probability is at most
    1 in ``2 ** rare_bits``. This threshold is relaxed so that every item keeps the rarer half of
    its n-grams, and also the rarer half of those found in at most ``max_sharing`` distinct items.
    A seed is never dropped for being shared.
    """

    seed_words: int = 3
    rare_bits: float = 24.0
    max_sharing: int = 8
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def find(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` and ``item_id`` where the document has a copy of the item.

        Each row describes the best alignment, the earliest on a tie: its ``score``, ``similarity``
        (1 for a complete, exact copy) and span, from ``start_word`` to ``end_word`` (exclusive).

        Null texts and texts shorter than a seed never match. Long texts are not truncated. Rows
        with the same ``doc_id``, including null, are grouped together, and items with the same
        words are deduplicated to their smallest id. Other columns are ignored. The result is empty
        if either input is empty.
        """
        return self._copies(self._seeded_pairs(documents, benchmark), ["doc_id"])

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Drop rows whose text contains a copy of a benchmark item, preserving all columns.

        A clean row is kept even if it shares its id with a contaminated row, or both ids are null.
        """
        key_cols = ["doc_id", "text_hash"]
        matches = self._copies(self._seeded_pairs(documents, benchmark), key_cols)
        contaminated = materialize(matches.select(*key_cols).distinct(), "contaminated")
        same_id = documents["doc_id"].eqNullSafe(contaminated["doc_id"])
        return documents.join(
            contaminated,
            same_id & (text_hash() == contaminated["text_hash"]),
            "left_anti",
        )

    def _seeded_pairs(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Join each document passage to every item it shares a seed with."""
        documents = select_document_texts(documents)
        items = materialize(self._items(benchmark), "benchmark-items")
        seeds = materialize(self._rare_seeds(items, documents), "benchmark-seeds")
        max_item_length = items.agg(F.max(size("item_words"))).first()[0] or 1
        # An alignment spanning more words than this cannot score above zero.
        passages = self._suspect_passages(
            documents, seeds, reach=(MATCH + 1) * max_item_length
        )
        with_passage_ids = passages.withColumn("passage", monotonically_increasing_id())
        passages = materialize(with_passage_ids, "suspect-passages")

        hits = passages.select("passage", explode("seeds").alias("seed"))
        return (
            lookup_join(
                _find_candidate_pairs(hits, seeds), items.drop("ngrams"), ["item"]
            )
            .repartition(get_shuffle_partitions(documents.sparkSession), "passage")
            .join(passages.drop("seeds"), "passage")
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return each distinct ``item`` with its word and n-gram hashes."""

        def tokenize_items(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                tokens = TokenizedTexts.of(batch["text"])
                hashes = {
                    "item_words": tokens.hashes,
                    "ngrams": tokens.ngram_keys(self.seed_words),
                }
                list_arrays = {
                    name: pa.ListArray.from_arrays(
                        tokens.offsets, values.view(np.int64)
                    )
                    for name, values in hashes.items()
                }
                yield pa.record_batch({"item_id": batch["item_id"], **list_arrays})

        texts = benchmark.select(col("item_id").cast("bigint"), sanitize_utf8("text"))
        complete_ngrams = F.slice("ngrams", self.seed_words, size("ngrams")).alias(
            "ngrams"
        )
        return (
            texts.mapInArrow(tokenize_items, _ITEMS_SCHEMA)
            .groupBy(
                xxhash64("item_words").alias("item"), "item_words", complete_ngrams
            )
            .agg(F.min("item_id").alias("item_id"))
        )

    def _rare_seeds(self, items: DataFrame, documents: DataFrame) -> DataFrame:
        """Select each item's seeds, returning one row per ``seed`` and ``item``.

        Rarity is based on word frequencies rather than the n-gram's own count, which the
        contamination itself would inflate.
        """
        words = items.select(
            "item", "ngrams", posexplode("item_words").alias("place", "word")
        )
        words = words.select(
            "item", "place", "word", get("ngrams", "place").alias("seed")
        )
        item_window = Window.partitionBy("item")
        seed_window = item_window.orderBy("place").rowsBetween(0, self.seed_words - 1)
        ngrams = (
            lookup_join(
                words,
                _compute_word_surprisal(words.select("word"), documents),
                ["word"],
            )
            .select("item", "seed", F.sum("bits").over(seed_window).alias("bits"))
            .filter(col("seed").isNotNull())
            .distinct()
        )
        item_ngrams = items.select(explode(array_distinct("ngrams")).alias("seed"))
        item_counts = item_ngrams.groupBy("seed").agg(count("*").alias("sharing"))
        sharing_limit = greatest(
            F.min("sharing").over(item_window), lit(self.max_sharing)
        )
        medians = (
            median(col_name).over(item_window) for col_name in ("bits", "own_bits")
        )
        return (
            lookup_join(ngrams, item_counts, ["seed"])
            .withColumn("own_bits", when(col("sharing") <= sharing_limit, col("bits")))
            .withColumn("limit", least(*medians, lit(self.rare_bits)))
            .filter(col("bits") >= col("limit"))
            .select("seed", "item")
            .distinct()
        )

    def _suspect_passages(
        self, documents: DataFrame, seeds: DataFrame, reach: int
    ) -> DataFrame:
        """Extract the words within ``reach`` of candidate seeds, one row per bucket of nearby seeds."""
        may_be_seed = build_bloom_filter(seeds.select("seed"))

        def extract_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                tokens = TokenizedTexts.of(batch["text"])
                keys = tokens.ngram_keys(self.seed_words).view(np.int64)
                hits = np.flatnonzero(
                    may_be_seed(keys) & tokens.ends_ngram(self.seed_words)
                )
                if len(hits):
                    yield _extract_passages(hits, keys, tokens, batch, reach)

        return documents.select("*", text_hash()).mapInArrow(
            extract_candidates, _PASSAGES_SCHEMA
        )

    def _copies(self, pairs: DataFrame, key_cols: list[str]) -> DataFrame:
        """Align each pair, and keep the best match per document and item if it meets the threshold."""
        aligned = pairs.withColumn(
            "at", arrow_udf(_align, _ALIGNMENT_SCHEMA)("item_words", "words")
        )
        sort_key = struct(
            (-col("at.score")).alias("negated_score"),
            (col("first_word") + col("at.start")).alias("start_word"),
            (col("first_word") + col("at.end")).alias("end_word"),
        )
        group_keys = [*key_cols, "item", "item_id", size("item_words").alias("length")]
        best_alignments = aligned.groupBy(*group_keys).agg(
            F.min(sort_key).alias("best")
        )
        score = -col("best.negated_score")
        length = col("length")
        uncapped_threshold = greatest(self.min_similarity * length, lit(self.min_words))
        word_threshold = least(uncapped_threshold, lit(self.enough_words), length)
        return best_alignments.filter(score >= MATCH * word_threshold).select(
            *key_cols,
            "item_id",
            score.alias("score"),
            (score / (MATCH * length)).alias("similarity"),
            "best.start_word",
            "best.end_word",
        )


def _find_candidate_pairs(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distinct ``passage`` and ``item`` pairs that share a seed.

    Seeds that belong to the same set of items are collapsed into one group, so text shared by many
    items produces one join row per item rather than one per item and seed.
    """
    seed_groups = seeds.groupBy("seed").agg(bit_xor("item").alias("owners"))
    group_items = (
        lookup_join(seeds, seed_groups, ["seed"]).select("owners", "item").distinct()
    )
    passage_groups = (
        lookup_join(hits, seed_groups, ["seed"]).select("passage", "owners").distinct()
    )
    return (
        lookup_join(passage_groups, group_items, ["owners"])
        .select("passage", "item")
        .distinct()
    )


def _compute_word_surprisal(target_words: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the surprisal in ``bits`` of each target ``word`` from its smoothed corpus frequency."""
    may_be_target = build_bloom_filter(target_words)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            hashes = TokenizedTexts.of(batch["text"]).hashes.view(np.int64)
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            is_candidate = may_be_target(unique_hashes)
            yield pa.record_batch(
                {"word": unique_hashes[is_candidate], "n": counts[is_candidate]}
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "n": [counts[~is_candidate].sum()]}
            )

    partial_counts = documents.select("text").mapInArrow(
        count_words, "word bigint, n bigint"
    )
    smoothed = partial_counts.unionByName(
        target_words.distinct().withColumn("n", lit(1))
    )
    counts = materialize(
        smoothed.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    total = counts.agg(F.sum("n")).first()[0]
    return counts.select("word", log2(try_divide(lit(total), "n")).alias("bits"))


def _extract_passages(
    hits: np.ndarray,
    keys: np.ndarray,
    tokens: TokenizedTexts,
    batch: pa.RecordBatch,
    reach: int,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(tokens.offsets, hits, side="right") - 1
    buckets = hits - (hits - tokens.offsets[doc_indices]) % (2 * reach)
    group_offsets = np.flatnonzero(np.diff(buckets, prepend=-1))
    groups = np.split(hits, group_offsets[1:])
    doc_indices = doc_indices[group_offsets]
    starts = np.maximum(hits[group_offsets] - reach, tokens.offsets[doc_indices])
    ends = np.minimum(
        [group[-1] + reach for group in groups], tokens.offsets[doc_indices + 1]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "text_hash": batch["text_hash"].take(doc_indices),
            "first_word": starts - tokens.offsets[doc_indices],
            "words": [
                tokens.hashes[start:end].view(np.int64)
                for start, end in zip(starts, ends)
            ],
            "seeds": [np.unique(keys[group]) for group in groups],
        }
    )


def _align(items: pa.Array, passages: pa.Array) -> pa.Array:
    alignments = [
        local_alignment(item.values.to_numpy(), passage.values.to_numpy())
        for item, passage in zip(items, passages)
    ]
    return pa.array(
        alignments, pa.struct({name: pa.int64() for name in ("score", "start", "end")})
    )
