"""Predefined queries that run each corpus operator over a folder of tables."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from renown.llm import simhash, url_filter
from renown.llm.backoff import StupidBackoff
from renown.llm.chat import format_conversations, parse_turns, unescape
from renown.llm.decontamination import Decontaminator
from renown.llm.html_text import extract_text
from renown.llm.licences import scan_licences
from renown.llm.neighbours import find_nearest_neighbours
from renown.llm.packing import pack_documents
from renown.llm.reply_trees import turns_as_replies
from renown.llm.tasks import map_rows, make_scalar_udf
from renown.llm.toxicity import ToxicityModel, fit_toxicity
from renown.sources.tables import create_small_df, ensure_scan_parallelism, table_path

TOKENIZER_NAME = "byte_bpe_50k.json"
URL_RULES = [
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
]
NEIGHBOURS = 20
QUERY_EVERY = 20

_DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_scan_parallelism(read_corpus_table(spark, folder, "documents"))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the standard tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for evaluation."""
    return F.crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(
    spark: SparkSession, folder: str, documents: DataFrame
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout split."""
    return fit_toxicity(
        documents, read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    documents = read_documents(spark, folder)
    scores = toxicity_model(spark, folder, documents).score(documents)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "terms"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = create_small_df(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.classify_urls(read_corpus_table(spark, folder, "pages"), rules)


URL_VERDICTS_SQL = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return StupidBackoff().score(read_documents(spark, folder))


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence texts and notices in the documents."""
    return scan_licences(read_documents(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each packed piece's location and the CRC-32 of its token ids as 32-bit integers."""
    packed = pack_documents(
        read_documents(spark, folder), tokenizer_file(tokenizer_dir)
    )
    dtype = packed.dtype
    crc32 = make_scalar_udf(
        lambda ids: zlib.crc32(np.frombuffer(ids, dtype).astype("<u4")), "bigint"
    )
    return packed.pieces.withColumn("ids_crc32", crc32(col("ids"))).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and alignment."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return Decontaminator().find(read_documents(spark, folder), benchmark)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(vectors, queries, NEIGHBOURS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(
        ensure_scan_parallelism(read_corpus_table(spark, folder, "pages"))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the output."""
    formatted = format_conversations(turns_as_replies(turns))
    parts = formatted.select("conv_id", "part", "text", "loss_spans").repartition(
        "conv_id"
    )
    return map_rows(parts.sortWithinPartitions("conv_id", "part"), _digests, _DIGESTS)


def _digests(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each conversation's digests, streaming its parts in order as hashing is sequential."""
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = total_chars = 0
        for *_, text, spans in conv_parts:
            for role, content in parse_turns(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in spans:
                loss_text = unescape(
                    text[span["start"] : span["start"] + span["length"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            total_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars
