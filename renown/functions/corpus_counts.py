"""Task-local term counting over a bounded batch of whole products or slices of large products.

Follows the same rules as ``renown.operators.terms``. The input has one row per comment, with
``product`` and ``words`` columns. Terms and bigrams are counted as integer ids, without being
exploded into rows.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class _Terms(NamedTuple):
    """Counts per product and term. ``corpus`` is the product index, ``shown`` the display form."""

    corpus: np.ndarray
    product: pa.DictionaryArray
    shown: pa.Array
    frequency: np.ndarray
    word_total: np.ndarray


class _Phrases(NamedTuple):
    """Two-word phrase counts. ``first`` and ``second`` are indices into the ``_Terms`` arrays."""

    first: np.ndarray
    second: np.ndarray
    shown: pa.Array
    frequency: np.ndarray


def _count_terms(
    comments: pa.Table, stops: list[str]
) -> tuple[_Terms, np.ndarray, np.ndarray]:
    """Return term counts and the first and second term indices of every bigram occurrence."""
    products = (
        comments["product"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    words = comments["words"].combine_chunks()
    tokens = words.flatten().dictionary_encode()
    vocabulary = tokens.dictionary
    word_ids = tokens.indices.to_numpy()
    is_stop = pc.is_in(vocabulary, pa.array(stops, vocabulary.type))
    is_plural = pc.and_not(
        pc.ends_with(vocabulary, "s"), pc.ends_with(vocabulary, "ss")
    )
    stems = pc.if_else(
        is_plural, pc.utf8_rtrim(vocabulary, "s"), vocabulary
    ).dictionary_encode()

    positions = np.flatnonzero(~np.asarray(is_stop)[word_ids])
    word_ids = word_ids[positions]
    comment_ids = pc.list_parent_indices(words).to_numpy()[positions]
    product_ids = products.indices.to_numpy().astype(np.int64)[comment_ids]
    keys = product_ids * len(vocabulary) + stems.indices.to_numpy()[word_ids]
    keys, term_ids, frequency = np.unique(keys, return_inverse=True, return_counts=True)

    display_ids = np.empty_like(keys)
    is_singular = ~np.asarray(is_plural)[word_ids]
    display_ids[term_ids] = word_ids
    display_ids[term_ids[is_singular]] = word_ids[is_singular]
    corpus = keys // len(vocabulary)
    product = pa.DictionaryArray.from_arrays(corpus, products.dictionary)
    terms = _Terms(
        corpus,
        product,
        vocabulary.take(display_ids),
        frequency,
        np.bincount(product_ids)[corpus],
    )
    is_adjacent = (np.diff(positions) == 1) & (np.diff(comment_ids) == 0)
    return terms, term_ids[:-1][is_adjacent], term_ids[1:][is_adjacent]


def _count_pairs(
    terms: _Terms, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first term index, second term index and frequency of each distinct bigram."""
    pair_keys, pair_counts = np.unique(
        first * len(terms.shown) + second, return_counts=True
    )
    return *np.divmod(pair_keys, len(terms.shown)), pair_counts


def _likelihood_ratio(*counts: np.ndarray) -> np.ndarray:
    """Compute Dunning's log-likelihood ratio from bigram, first-word, second-word and total counts.

    Returns NaN where the counts do not form a valid contingency table.
    """
    k, a, b, n = (count.astype(np.float64) for count in counts)
    cells = [
        (k, a, b),
        (a - k, a, n - b),
        (b - k, n - a, b),
        (n - a - b + k, n - a, n - b),
    ]
    with np.errstate(divide="ignore", invalid="ignore"):
        score = 2 * sum(
            np.where(
                observed > 0,
                observed * np.log(observed * n / (row_total * col_total)),
                0.0,
            )
            for observed, row_total, col_total in cells
        )
    return np.where(
        np.min([observed for observed, _, _ in cells], axis=0) >= 0, score, np.nan
    )


def _count(
    comments: pa.Table, stops: list[str], threshold: float
) -> tuple[_Terms, _Phrases]:
    terms, first, second = _count_terms(comments, stops)
    first, second, pair_counts = _count_pairs(terms, first, second)
    score = _likelihood_ratio(
        pair_counts,
        terms.frequency[first],
        terms.frequency[second],
        terms.word_total[first],
    )
    first, second, pair_counts = (
        col[score > threshold] for col in (first, second, pair_counts)
    )
    space = pa.scalar(" ", terms.shown.type)
    texts = pc.binary_join_element_wise(
        terms.shown.take(first), terms.shown.take(second), space
    )
    return terms, _Phrases(first, second, texts, pair_counts)


def compute_shard_counts(comments: pa.Table, stops: list[str]) -> pa.Table:
    """Compute this task's partial counts for large products, as one row per product and shard.

    Each product has ``slices`` shards, and a word or bigram hashes to the same shard in every task.
    Words are joined with spaces; unigram entries have an empty ``next_word``.
    """
    terms, first, second = _count_terms(comments, stops)
    first, second, pair_counts = _count_pairs(terms, first, second)
    empty, space = (pa.scalar(text, terms.shown.type) for text in ("", " "))
    words = pa.concat_arrays([terms.shown, pa.repeat(empty, 1)])
    term_counts = np.append(terms.frequency, 0)
    term_ids = np.arange(len(terms.shown))
    first = np.append(term_ids, first)
    second = np.append(np.full_like(term_ids, len(term_ids)), second)

    stems = pc.utf8_rtrim(words, "s").cast(pa.binary()).to_pylist()
    stem_hashes = np.fromiter(map(crc32, stems), np.int64)
    products = terms.product.dictionary
    corpus = terms.corpus[first]
    num_shards = (
        comments["slices"].take(pc.index_in(products, comments["product"])).to_numpy()
    )
    shard = (stem_hashes[first] + stem_hashes[second] // 2) % num_shards[corpus]
    order = np.lexsort((shard, corpus))
    corpus, shard = corpus[order], shard[order]
    offsets = np.flatnonzero(np.diff(corpus, prepend=-1) | np.diff(shard, prepend=-1))

    def pack_by_shard(values: pa.Array | np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(offsets, len(order)), values.take(order)
        )

    return pa.table(
        {
            "product": products.take(corpus[offsets]),
            "shard": shard[offsets],
            "word": pc.binary_join(pack_by_shard(words.take(first)), space),
            "next_word": pc.binary_join(pack_by_shard(words.take(second)), space),
            "frequency": pack_by_shard(
                np.append(terms.frequency, pair_counts).astype(np.int32)
            ),
            "first_seen": pack_by_shard(term_counts[first].astype(np.int32)),
            "second_seen": pack_by_shard(term_counts[second].astype(np.int32)),
        }
    )


def count_phrases(comments: pa.Table, stops: list[str], threshold: float) -> pa.Table:
    """Return the bigrams that score above ``threshold``, with the counts used to score them."""
    terms, phrases = _count(comments, stops, threshold)
    return pa.table(
        {
            "product": terms.product.take(phrases.first).dictionary_decode(),
            "phrase": phrases.shown,
            "frequency": phrases.frequency,
            "first_count": terms.frequency[phrases.first],
            "second_count": terms.frequency[phrases.second],
            "word_total": terms.word_total[phrases.first],
        }
    )


def compute_cloud_terms(
    comments: pa.Table, stops: list[str], size: int, threshold: float
) -> pa.Table:
    """Return the ``size`` most frequent words and phrases for each product.

    Each phrase's count is subtracted from the counts of its two words.
    """
    terms, phrases = _count(comments, stops, threshold)
    unigram_counts = terms.frequency.copy()
    for term_ids in (phrases.first, phrases.second):
        np.subtract.at(unigram_counts, term_ids, phrases.frequency)
    unigram_ids = np.flatnonzero(unigram_counts > 0)
    ranked = pa.table(
        {
            "corpus": terms.corpus[np.concatenate([unigram_ids, phrases.first])],
            "term": pa.concat_arrays([terms.shown.take(unigram_ids), phrases.shown]),
            "frequency": np.concatenate(
                [unigram_counts[unigram_ids], phrases.frequency]
            ),
        }
    ).sort_by(
        [("corpus", "ascending"), ("frequency", "descending"), ("term", "ascending")]
    )
    corpus = ranked["corpus"].to_numpy()
    frequency = ranked["frequency"].to_numpy()
    product_offsets = np.searchsorted(corpus, corpus)
    rank = np.arange(len(corpus)) - product_offsets + 1
    top_indices = np.flatnonzero(rank <= size)
    return pa.table(
        {
            "product": terms.product.dictionary.take(corpus[top_indices]),
            "term": ranked["term"].take(top_indices),
            "term_rank": rank[top_indices].astype(np.int32),
            "frequency": frequency[top_indices],
            "weight": frequency[top_indices] / frequency[product_offsets[top_indices]],
        }
    )


def compute_packed_cloud_terms(
    comments: pa.Table, stops: list[str], size: int, threshold: float
) -> pa.Table:
    """Return the output of ``compute_cloud_terms`` packed into one row per product.

    Terms are joined with commas; ranks, frequencies and weights are stored as arrays.
    """
    cloud = compute_cloud_terms(comments, stops, size, threshold)
    offsets = np.flatnonzero(cloud["term_rank"].to_numpy() == 1)

    def pack_by_product(name: str) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(offsets, len(cloud)), cloud[name].combine_chunks()
        )

    return pa.table(
        {
            "product": cloud["product"].take(offsets),
            "term": pc.binary_join(
                pack_by_product("term"), pa.scalar(",", cloud["term"].type)
            ),
            **{
                name: pack_by_product(name)
                for name in ("term_rank", "frequency", "weight")
            },
        }
    )
