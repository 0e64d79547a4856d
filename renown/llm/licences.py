"""Detect licence texts and notices using the Dice coefficient of word bigrams.

A licence rarely spans a whole document, so templates are compared with candidate passages:
consecutive sentences or lines, and word windows that start and end on a template's bigrams.
Two sets can reach a Dice coefficient of ``t`` only if the smaller is at least ``t / (2 - t)`` times
the size of the larger, so passages are joined to templates on size and only those pairs are scored.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, OrderedDict, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    floor,
    inline,
    log2,
    sequence,
    struct,
)

from renown.llm.licence_templates import TEMPLATES, LicenceTemplate
from renown.llm.tasks import select_document_texts, map_rows, cache_per_worker

MIN_DICE = 0.8
MAX_TEMPLATE_BIGRAMS = 1_000_000

# Synonyms and stop words used to normalise licence notices.
SYNONYMS = {
    "licence": "license",
    **dict.fromkeys(["licenced", "released", "distributed", "available"], "licensed"),
    **dict.fromkeys(
        ["software", "program", "library", "project", "file", "code"], "work"
    ),
    "https": "http",
}
STOP_WORDS = frozenset(["a", "an", "the", "v", "version"])

# A sentence or line, ending at a line break or at terminal punctuation followed by whitespace.
_SEGMENT = re.compile(r"\S(?:[^\n.!?]+|[.!?](?=\S))*+[.!?]?")
# An alphabetic token, or a version number without its trailing ".0".
_WORD = re.compile(r"([^\W\d_]+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?")
_PASSAGES_SCHEMA = (
    "doc_id bigint, start_char int, end_char int, bigrams array<string>, cut_for int"
)
_SIZE_BUCKETS_PER_DOUBLING = 4

Bigram = tuple[str, str]


class _PassageSearch(NamedTuple):
    """Passage search parameters for templates with the given ``known`` bigrams and size range.

    A passage starts at a word index in ``firsts`` and ends at one in ``lasts``, both sorted
    ascending. If ``cut_for`` is a template id, passages are compared only with that template.
    """

    known: set[Bigram]
    smallest: int
    largest: int
    firsts: list[int]
    lasts: list[int]
    cut_for: int | None = None


def normalised_words(text: str) -> list[str]:
    """Return lowercase tokens with synonyms mapped and punctuation and stop words removed."""
    words = _WORD.findall(text.lower())
    return [SYNONYMS.get(word, word) for word in words if word not in STOP_WORDS]


def scan_licences(
    documents_df: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``licence``, with the best passage's ``dice``.

    The matched passage is ``text[start_char:end_char]``. Among overlapping matches, the one with
    the highest count of shared minus differing bigrams against its template is kept. Ties are
    broken by earliest start, longest passage, then licence name. A passage that starts or ends
    mid-sentence must identify its licence uniquely; "this work is licensed under" is not enough.

    Null and empty texts produce no matches. Long texts are not truncated. Rows with the same
    ``doc_id``, including null, are grouped together. Other columns are ignored, and empty input
    returns no rows.
    """
    spark = documents_df.sparkSession
    template_bigrams = [
        (licence, set(pairwise(normalised_words(text)))) for licence, text in templates
    ]
    template_bigrams = [
        (licence, bigrams) for licence, bigrams in template_bigrams if bigrams
    ]
    if (
        not 0
        < sum(len(bigrams) for _, bigrams in template_bigrams)
        <= MAX_TEMPLATE_BIGRAMS
    ):
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_BIGRAMS} bigrams in all"
        )
    min_ratio = min_dice / (2 - min_dice) - 1e-9
    get_extractor = cache_per_worker(
        spark, PassageExtractor, template_bigrams, min_ratio
    )

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, *passage)
            for doc_id, text in rows
            for passage in get_extractor().passages(text or "")
        )

    passages_df = map_rows(
        select_document_texts(documents_df), extract_passages, _PASSAGES_SCHEMA
    )
    passage_size = F.size("bigrams")
    template_size = F.size("template")
    shared_count = F.size(array_intersect("bigrams", "template"))
    scored_df = (
        passages_df.withColumn("size_class", _size_bucket(passage_size))
        .join(
            broadcast(_bucket_templates_by_size(spark, template_bigrams, min_ratio)),
            "size_class",
        )
        .filter(col("cut_for").isNull() | (col("cut_for") == col("number")))
        .filter(
            passage_size.between(template_size * min_ratio, template_size / min_ratio)
        )
        .withColumn("dice", 2 * shared_count / (passage_size + template_size))
        .withColumn("misfit", passage_size + template_size - 3 * shared_count)
    )
    return _select_best_matches(scored_df.filter(col("dice") >= min_dice))


class PassageExtractor:
    """Extracts candidate passages that could match a licence template.

    A passage is either a sequence of whole sentences or lines, or a word window that starts and
    ends on a template's bigrams and identifies its licence. A candidate is pruned only if it cannot
    reach the Dice threshold, or if a longer enclosing passage scores at least as well.
    """

    def __init__(
        self, template_bigrams: list[tuple[str, set[Bigram]]], min_ratio: float
    ):
        self._licences, self._templates = zip(*template_bigrams)
        self._ratio = min_ratio
        self._owners = defaultdict(list)
        for template_id, template in enumerate(self._templates):
            for bigram in template:
                self._owners[bigram].append(template_id)
        self._known = set(self._owners)

    def passages(self, text: str) -> Iterator[tuple[int, int, list[str], int | None]]:
        """Yield each passage's start, end, distinct bigrams and, for word windows, template id."""
        words = normalised_words(text)
        candidates = self._possible_templates(words)
        if not candidates:
            return
        segment_offsets = _segment_boundaries(text)
        word_offsets = _word_boundaries(text)
        known_bigrams = set().union(*candidates.values())
        sizes = list(map(len, candidates.values()))
        hits = [
            (pos, bigram)
            for pos, bigram in enumerate(pairwise(words))
            if bigram in known_bigrams
        ]
        searches = [
            _PassageSearch(
                known_bigrams, min(sizes), max(sizes), *map(list, segment_offsets)
            )
        ]
        searches += [
            _candidate_windows(hits, template_id, template)
            for template_id, template in candidates.items()
        ]
        for search, first_pos, last_pos, bigrams in self._spans(words, searches):
            if search.cut_for is None or self._tells_licence(bigrams, search.cut_for):
                starts, ends = (
                    segment_offsets if search.cut_for is None else word_offsets
                )
                yield starts[first_pos], ends[last_pos], list(
                    map(" ".join, bigrams)
                ), search.cut_for

    def _tells_licence(self, bigrams: list[Bigram], template_id: int) -> bool:
        """Check whether the bigrams cover the whole template or a subset unique to its licence."""
        shared = self._templates[template_id].intersection(bigrams)
        if shared == self._templates[template_id]:
            return True
        candidate_ids = min((self._owners[bigram] for bigram in shared), key=len)
        matching_licences = {
            self._licences[i] for i in candidate_ids if shared <= self._templates[i]
        }
        return len(matching_licences) == 1

    def _possible_templates(self, words: list[str]) -> dict[int, set[Bigram]]:
        """Return the templates, keyed by id, that share enough bigrams with the text to match."""
        shared = self._known.intersection(pairwise(words))
        shared_counts = Counter(
            template_id for bigram in shared for template_id in self._owners[bigram]
        )
        return {
            template_id: self._templates[template_id]
            for template_id, count in shared_counts.items()
            if count >= self._ratio * len(self._templates[template_id])
        }

    def _spans(
        self, words: list[str], searches: list[_PassageSearch]
    ) -> Iterator[tuple]:
        """Yield each passage's search, first and last word indices, and distinct bigrams.

        Iterating in reverse keeps the bigrams ordered by next occurrence, so extending a passage
        over repeated text takes no extra work.
        """
        searches_by_start = defaultdict(list)
        for search in searches:
            for first_pos in search.firsts:
                searches_by_start[first_pos].append(search)
        next_positions = OrderedDict({None: len(words) - 1})
        for first_pos in reversed(range(len(words) - 1)):
            bigram = words[first_pos], words[first_pos + 1]
            next_positions[bigram] = first_pos
            next_positions.move_to_end(bigram, last=False)
            for search in searches_by_start.get(first_pos, ()):
                for last_pos, bigrams in self._extensions(search, next_positions):
                    yield search, first_pos, last_pos, bigrams

    def _extensions(
        self, search: _PassageSearch, next_positions: dict
    ) -> Iterator[tuple[int, list[Bigram]]]:
        """Extend a passage until its unmatched bigrams rule out even a full template match."""
        bigrams, shared_count = [], 0
        max_unmatched = search.largest / self._ratio - search.largest
        for (bigram, pos), (_, next_pos) in pairwise(next_positions.items()):
            bigrams.append(bigram)
            shared_count += bigram in search.known
            if (
                len(bigrams) - shared_count > max_unmatched
                or len(bigrams) * self._ratio > search.largest
            ):
                return
            if shared_count >= self._ratio * max(len(bigrams), search.smallest):
                insertion_point = bisect(search.lasts, next_pos)
                if insertion_point and search.lasts[insertion_point - 1] > pos:
                    yield search.lasts[insertion_point - 1], bigrams.copy()


def _candidate_windows(
    hits: list[tuple[int, Bigram]], template_id: int, template: set[Bigram]
) -> _PassageSearch:
    """Build a search over windows aligned to consecutive runs of a template's bigrams.

    A window that starts or ends mid-run never scores better than one that includes the full run.
    """
    positions = {pos for pos, bigram in hits if bigram in template}
    run_starts = sorted(pos for pos in positions if pos - 1 not in positions)
    run_ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return _PassageSearch(
        template, len(template), len(template), run_starts, run_ends, template_id
    )


def _word_boundaries(text: str) -> tuple[list[int], list[int]]:
    """Return the start and end offsets of each normalised word in the original text."""
    lowercase_text, source_offsets = text.lower(), range(len(text))
    if len(lowercase_text) != len(text):
        source_offsets = [
            offset for offset, char in enumerate(text) for _ in char.lower()
        ]
    spans = [
        match.span()
        for match in _WORD.finditer(lowercase_text)
        if match[1] not in STOP_WORDS
    ]
    return [source_offsets[start] for start, _ in spans], [
        source_offsets[end - 1] + 1 for _, end in spans
    ]


def _segment_boundaries(text: str) -> tuple[dict[int, int], dict[int, int]]:
    """Return each sentence or line's start and end offsets, keyed by first and last word index."""
    starts, ends, word_pos = {}, {}, 0
    for segment in _SEGMENT.finditer(text):
        if word_count := len(normalised_words(segment[0])):
            starts[word_pos], ends[word_pos + word_count - 1] = segment.span()
            word_pos += word_count
    return starts, ends


def _size_bucket(size: Column) -> Column:
    return floor(log2(size) * _SIZE_BUCKETS_PER_DOUBLING)


def _bucket_templates_by_size(
    spark: SparkSession, template_bigrams: list[tuple], min_ratio: float
) -> DataFrame:
    """Explode each ``template`` into one row per ``size_class`` overlapping its size bounds."""
    table = pa.table(
        {
            "number": list(range(len(template_bigrams))),
            "licence": [licence for licence, _ in template_bigrams],
            "template": [
                list(map(" ".join, bigrams)) for _, bigrams in template_bigrams
            ],
        }
    )
    size = F.size("template")
    buckets = sequence(_size_bucket(size * min_ratio), _size_bucket(size / min_ratio))
    return spark.createDataFrame(table).withColumn("size_class", explode(buckets))


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    """Keep the best match per document and licence, dropping any overlapped by a better one."""
    match_struct = struct(
        "misfit", "start_char", -col("end_char"), "end_char", "licence", "dice"
    )
    per_licence_df = matches_df.groupBy("doc_id", "licence").agg(
        F.min(match_struct).alias("finding")
    )
    per_document_df = per_licence_df.groupBy("doc_id").agg(
        collect_list("finding").alias("findings")
    )

    def is_suppressed(match: Column) -> Column:
        def overlaps_and_outranks(other: Column) -> Column:
            is_disjoint = (other.end_char <= match.start_char) | (
                match.end_char <= other.start_char
            )
            return (other < match) & ~is_disjoint

        return exists("findings", overlaps_and_outranks)

    best_matches = inline(F.filter("findings", lambda match: ~is_suppressed(match)))
    best_matches_df = per_document_df.select("doc_id", best_matches)
    return best_matches_df.select("doc_id", "licence", "dice", "start_char", "end_char")
