"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance d share a variant within ceil(d / 2) of each. Every
distinct fingerprint emits its variants, so one shuffle by variant co-locates all candidate pairs.
Fingerprints are deduplicated first, which limits the rows per variant to the size of one Hamming
ball, regardless of how many documents are similar.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    struct,
    when,
)

from renown.llm.components import find_component_roots
from renown.llm.tasks import select_document_texts, make_scalar_udf, text_hash
from renown.operators.groups import get_top_n_per_group
from renown.operators.joins import lookup_join
from renown.session import get_shuffle_partitions
from renown.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Each fingerprint has 2,081 variants at distance 4, and would have 43,745 at distance 5.
MAX_SUPPORTED_DISTANCE = 4
_SHINGLES_PER_STEP = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash fingerprint of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. Text shorter than a shingle is treated as one
    shingle, and text with no words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hash_bytes = np.fromiter(digests, ">u8").view(np.uint8).reshape(-1, 8)
    bit_counts = sum(
        np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_STEP], axis=1).sum(
            0, dtype=np.int32
        )
        for start in range(0, len(hash_bytes), _SHINGLES_PER_STEP)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hash_bytes) // 2).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Null and empty texts
    have fingerprint 0, so they are grouped together. Long texts are not truncated. Other columns
    are ignored. See ``group_fingerprints`` for how null and duplicate ids are handled.
    """
    return group_fingerprints(
        _materialize_fingerprints(documents, shingle_words), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. The input is read twice.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. All rows are
    returned, including duplicates, and empty input produces no rows. Rows with a null id are
    connected like any other, and a group of only such rows has a null ``component_id``.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    with_roots = _assign_component_roots(fingerprints, col("doc_id"), max_distance)
    component_ids = with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    lookup = lookup_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    grouped = lookup_join(fingerprints, lookup, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    Different texts with the same id are treated as separate documents, with ties broken by text
    hash. Exact duplicates are reduced to one row. Rows with a null id are always kept.
    """
    doc_keys = ["doc_id", "text_hash"]
    has_id = col("doc_id").isNotNull()
    fingerprints = _materialize_fingerprints(documents, shingle_words, text_hash())
    with_roots = _assign_component_roots(
        fingerprints, when(has_id, struct(*doc_keys)), max_distance
    )
    canonical = (
        with_roots.groupBy("root")
        .agg(F.min("least").alias("keeper"))
        .select("keeper.*")
    )
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    keyed = documents.filter(has_id).select(
        doc_id, text_hash(), struct("*").alias("row")
    )
    # Each task deduplicates its rows first, and the join then needs no additional shuffle.
    tiebreaker = col("row").dropFields("text").cast("string")
    deduped = get_top_n_per_group(keyed, doc_keys, [tiebreaker], 1, "place").join(
        canonical, doc_keys
    )
    return deduped.select("row.*").union(documents.filter(~has_id))


def _materialize_fingerprints(
    documents: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``fingerprint`` and ``extra_cols``."""
    simhash_udf = make_scalar_udf(
        partial(simhash, shingle_words=shingle_words), "bigint"
    )
    fingerprint = simhash_udf(col("text").cast("binary")).alias("fingerprint")
    fingerprints = select_document_texts(documents).select(
        "doc_id", fingerprint, *extra_cols
    )
    return materialize(fingerprints, "fingerprints")


def _assign_component_roots(
    fingerprints: DataFrame, label: Column, max_distance: int
) -> DataFrame:
    """Return the minimum label (``least``) and component ``root`` per distinct ``fingerprint``."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(label).alias("least"))
    roots = find_component_roots(_find_near_duplicate_pairs(fingerprints, max_distance))
    return distinct.join(roots, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "least", coalesce("root", "fingerprint").alias("root")
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (``high``, ``low``) connecting fingerprints within ``max_distance``.

    Fingerprints that share a variant are paired only with its hub, the fingerprint nearest to it.
    Every close pair has a variant whose hub is close to both, so connectivity is preserved.
    """
    flips = explode(lit(_bit_flip_masks((max_distance + 1) // 2))).alias("flips")
    # An explicit partition count stops Spark from coalescing the small input before the explode.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct = fingerprints.select("fingerprint").distinct()
    partitioned = distinct.repartition(num_partitions, F.hash("fingerprint"))
    variants = partitioned.select("fingerprint", flips).select(
        col("fingerprint").bitwiseXOR(col("flips")).alias("variant"), "flips"
    )
    variant_window = Window.partitionBy("variant").orderBy(bit_count("flips"), "flips")
    with_hub = variants.withColumn("hub_flips", first("flips").over(variant_window))
    node, hub = (
        col("variant").bitwiseXOR(col(name)) for name in ("flips", "hub_flips")
    )
    candidate_pairs = with_hub.filter(node != hub).select(
        greatest(node, hub).alias("high"), least(node, hub).alias("low")
    )
    hamming_distance = bit_count(col("high").bitwiseXOR(col("low")))
    return candidate_pairs.distinct().filter(hamming_distance <= max_distance)
