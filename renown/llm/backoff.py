"""Stupid Backoff language model scoring, using corpus-wide n-gram counts.

See Brants et al., "Large Language Models in Machine Translation", 2007. Scoring runs as a join:

1. Documents are batched into blocks, and each block is exploded into its n-grams of all orders.
2. The n-grams are hash-partitioned into shards. Each shard aggregates its part of the count table
   and joins it to the n-grams from each block.
3. The counts are shuffled back to their blocks, where each word is scored with backoff and the
   scores are summed per document.

N-grams are pre-aggregated per block before the shuffle, so frequent words do not cause skew.
The n-grams for each block and shard are packed into binary columns of a single row, because one
row per n-gram would be several times larger. N-grams are identified by hash and are never pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, try_divide

from renown.llm.tasks import select_document_texts, split_text_batches
from renown.llm.words import TokenizedTexts
from renown.session import get_shuffle_partitions
from renown.sources.scratch import materialize

_BLOCKS_SCHEMA = "doc_ids array<bigint>, words bigint, vocabulary binary, codes binary, offsets binary"
_NGRAMS_SCHEMA = "shard bigint, block bigint, key_gaps binary, counts binary"
_TOTALS_SCHEMA = "block bigint, shard bigint, totals binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_words bigint, log10_score double, matches array<bigint>"
)


@dataclass(frozen=True)
class StupidBackoff:
    """Scores each word by the longest n-gram, up to ``order`` words, found in the corpus.

    A word's score is that n-gram's count divided by its context's count, multiplied by ``discount``
    for each backoff step. Unigram scores are smoothed as ``(count + 1) / (corpus word count + 1)``.

    ``block_bytes`` (of text) and ``shard_ngrams`` bound per-task memory and do not affect the
    result. On a large corpus, raise both and the session's Arrow batch size as far as memory
    allows, so that each packed row holds many n-grams.

    An n-gram's hash collision probability is the number of distinct n-grams divided by
    ``2 ** key_bits``: 1 in 70,000 for a trillion n-grams. Up to 64 bits can be used, at the cost
    of one more byte per n-gram.
    """

    order: int = 3
    discount: float = 0.4
    key_bits: int = 56
    block_bytes: int = 6 << 20
    shard_ngrams: int = 3_000_000

    def score(self, documents: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` and ``matches`` per row.

        Counts come from ``corpus``. If it is omitted, each row is scored leave-one-out against the
        other rows of ``documents``, so a text cannot inflate its own score. ``matches[n]`` is the
        number of words whose longest matching n-gram has n words, with out-of-vocabulary words at 0.

        A null text or one with no words has score 0 and null perplexity. Long texts are not
        truncated. Every row is counted and returned, including duplicates and rows with a null id.
        Other columns are ignored, and an empty input returns no rows.
        """
        blocks, word_count = self._blocks(documents)
        leave_one_out = corpus is None
        corpus_blocks, corpus_word_count = (
            (blocks, word_count) if leave_one_out else self._blocks(corpus)
        )
        estimated_ngrams = self.order * (
            word_count if leave_one_out else word_count + corpus_word_count
        )
        num_partitions = get_shuffle_partitions(documents.sparkSession)
        num_shards = max(
            num_partitions, math.ceil(estimated_ngrams / self.shard_ngrams)
        )

        ngrams = self._exploded(blocks, num_shards)
        if not leave_one_out:
            corpus_ngrams = self._exploded(corpus_blocks, num_shards).drop("block")
            ngrams = ngrams.drop("counts").unionByName(
                corpus_ngrams, allowMissingColumns=True
            )
        totals = ngrams.groupBy("shard").applyInArrow(_count_and_join, _TOTALS_SCHEMA)

        def score_block(block: pa.Table, shard_totals: pa.Table) -> pa.Table:
            return self._sum_documents(
                block, shard_totals, corpus_word_count, leave_one_out
            )

        by_block = blocks.groupBy("block").cogroup(totals.groupBy("block"))
        perplexity = F.pow(10.0, -try_divide("log10_score", "n_words")).alias(
            "perplexity"
        )
        scores = by_block.applyInArrow(score_block, _SCORES_SCHEMA)
        return scores.select("doc_id", "n_words", "log10_score", perplexity, "matches")

    def _blocks(self, documents: DataFrame) -> tuple[DataFrame, int]:
        """Tokenize documents into blocks with unique ids, and return them with the total word count.

        The blocks are materialized so that a retried task reads the same blocks that the counts
        were looked up for.
        """

        def tokenize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, self.block_bytes):
                tokens = TokenizedTexts.of(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, batch.num_rows], batch["doc_id"]
                        ),
                        "words": [len(tokens.codes)],
                        "vocabulary": [
                            zstandard.compress(b" ".join(tokens.vocabulary))
                        ],
                        "codes": [_pack(tokens.codes)],
                        "offsets": [_pack(tokens.offsets)],
                    }
                )

        tokenized = select_document_texts(documents).mapInArrow(
            tokenize_blocks, _BLOCKS_SCHEMA
        )
        with_block_ids = tokenized.withColumn("block", monotonically_increasing_id())
        blocks = materialize(with_block_ids, "word-blocks")
        return blocks, blocks.agg(F.sum("words")).first()[0] or 0

    def _exploded(self, blocks: DataFrame, num_shards: int) -> DataFrame:
        """Explode each block into its distinct n-grams and their counts, one row per hash range."""

        def explode_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys_per_shard = np.uint64((2**self.key_bits - 1) // num_shards)
            lower_bounds = np.arange(num_shards, dtype=np.uint64) * keys_per_shard
            for batch in batches:
                for row_idx in range(batch.num_rows):
                    keys, counts = np.unique(
                        self._keys(_words(batch, row_idx)), return_counts=True
                    )
                    ranges = pairwise([*np.searchsorted(keys, lower_bounds), len(keys)])
                    slices = {
                        shard: slice(a, b)
                        for shard, (a, b) in enumerate(ranges)
                        if a < b
                    }
                    deltas = (
                        np.diff(keys[part], prepend=np.uint64(0))
                        for part in slices.values()
                    )
                    yield pa.record_batch(
                        {
                            "shard": list(slices),
                            "block": pa.repeat(batch["block"][row_idx], len(slices)),
                            "key_gaps": list(map(_pack, deltas)),
                            "counts": [_pack(counts[part]) for part in slices.values()],
                        }
                    )

        return (
            blocks.filter(col("words") > 0)
            .drop("doc_ids")
            .mapInArrow(explode_ngrams, _NGRAMS_SCHEMA)
        )

    def _keys(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the hash key of every n-gram in a block: all unigrams, then all bigrams, and so on."""
        orders = range(1, self.order + 1)
        keys = np.concatenate(
            [tokens.ngram_keys(n)[tokens.ends_ngram(n)] for n in orders]
        )
        return keys >> np.uint64(64 - self.key_bits)

    def _counts(
        self, tokens: TokenizedTexts, shard_totals: pa.Table, leave_one_out: bool
    ) -> Iterator[np.ndarray]:
        """Yield, for each order, the corpus count of the n-gram ending at each word."""
        parts = [_unpack(part) for part in shard_totals.sort_by("shard")["totals"]]
        totals = np.concatenate([np.empty(0, np.int64), *parts])
        ranks = _dense_ranks(self._keys(tokens))
        doc_indices = tokens.text_numbers()
        for n in range(1, self.order + 1):
            ngram_mask = tokens.ends_ngram(n)
            ngram_ranks, ranks = np.split(ranks, [np.count_nonzero(ngram_mask)])
            ngram_counts = totals[ngram_ranks]
            if leave_one_out:
                doc_ngram_ids = _dense_ranks(
                    doc_indices[ngram_mask] * np.int64(len(totals)) + ngram_ranks
                )
                ngram_counts -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
            counts = np.zeros(len(ngram_mask), np.int64)
            counts[ngram_mask] = ngram_counts
            yield counts

    def _sum_documents(
        self,
        block: pa.Table,
        shard_totals: pa.Table,
        corpus_word_count: int,
        leave_one_out: bool,
    ) -> pa.Table:
        tokens = _words(block, 0)
        doc_indices = tokens.text_numbers()
        lengths = np.diff(tokens.offsets)
        counts_by_order = self._counts(tokens, shard_totals, leave_one_out)
        prev_counts = next(counts_by_order)
        scores = (prev_counts + 1) / (
            corpus_word_count + 1 - (lengths[doc_indices] if leave_one_out else 0)
        )
        match_orders = (prev_counts > 0).astype(np.int32)
        for n, counts in enumerate(counts_by_order, start=2):
            seen = np.flatnonzero(counts)
            scores[tokens.ends_ngram(n)] *= self.discount
            # A context is at least as frequent as its n-gram, unless two hashes collide.
            scores[seen] = counts[seen] / np.maximum(
                prev_counts[seen - 1], counts[seen]
            )
            match_orders[seen], prev_counts = n, counts
        num_bins = self.order + 1
        matches = np.bincount(
            doc_indices * num_bins + match_orders, minlength=len(lengths) * num_bins
        )
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": lengths,
                "log10_score": np.bincount(
                    doc_indices, np.log10(scores), len(lengths)
                ).astype(float),
                "matches": pa.ListArray.from_arrays(
                    np.arange(len(lengths) + 1) * num_bins, matches
                ),
            }
        )


def _count_and_join(ngrams: pa.Table) -> pa.Table:
    """Aggregate one shard of the count table, and look up the n-grams of each block being scored."""
    keys = [np.cumsum(_unpack(deltas)) for deltas in ngrams["key_gaps"]]
    ranks = _dense_ranks(np.concatenate(keys))
    ranks_by_row = np.split(
        ranks, np.cumsum([len(row_keys) for row_keys in keys[:-1]], dtype=np.int64)
    )
    count_table = np.zeros(ranks.max() + 1, np.int64)
    for idx, counts in zip(ranks_by_row, ngrams["counts"]):
        if counts.is_valid:
            count_table[idx] += _unpack(counts)
    query_mask = ngrams["block"].is_valid()
    totals = [
        _pack(count_table[idx])
        for idx, is_query in zip(ranks_by_row, query_mask.to_pylist())
        if is_query
    ]
    query_rows = ngrams.select(["block", "shard"]).filter(query_mask)
    return query_rows.append_column("totals", pa.array(totals, pa.binary()))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    sort_indices = np.argsort(values)
    sorted_values = values[sort_indices]
    ranks = np.zeros(len(values), np.int32)
    ranks[sort_indices[1:]] = np.cumsum(
        sorted_values[1:] != sorted_values[:-1], dtype=np.int32
    )
    return ranks


def _words(blocks: pa.Table | pa.RecordBatch, row_idx: int) -> TokenizedTexts:
    vocabulary = zstandard.decompress(blocks["vocabulary"][row_idx].as_py()).split()
    return TokenizedTexts(
        vocabulary,
        _unpack(blocks["codes"][row_idx]),
        _unpack(blocks["offsets"][row_idx]),
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so unused high bytes take almost no space."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    chunks = [
        stream.compress(plane.tobytes()) + stream.flush(flush_mode) for plane in planes
    ]
    return b"".join([*chunks, stream.flush()])


def _unpack(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.stack(planes, axis=1).view("<i8").ravel()
