"""Lexicon-based toxicity scoring with fuzzy matching and context-aware weighting.

Each word that matches a lexicon term, exactly or approximately, is a hit. A hit is down-weighted
if it is quoted, reported or negated, and up-weighted if it addresses someone. A logistic curve maps
the strength and density of the hits in a text's most toxic passage to a score, so long texts
neither dilute abuse nor accumulate isolated hits. The lexicon and curve can be learned from labels.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import compress, count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    desc,
    exp,
    explode,
    first,
    lit,
    log1p,
    pmod,
    struct,
    xxhash64,
)

from renown.llm.fuzzy_terms import FuzzyTermMatcher
from renown.llm.tasks import (
    select_document_texts,
    make_scalar_udf,
    cache_per_worker,
    sanitize_utf8,
)
from renown.operators.joins import lookup_join
from renown.sources.scratch import materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 200_000
MAX_LEXICON_WORDS = 1_000_000

PASSAGE_WORDS = 400
WINDOW_WORDS = 3
QUOTATION_WORDS = 30
# Multipliers applied to a hit's strength, per edit and for each type of context.
PER_EDIT = 0.6
QUOTED = 0.15
REPORTED = 0.4
DENIED = 0.4
ADDRESSED = 1.5
# Cue words in English, French, German and Spanish.
REPORTING_WORDS = frozenset(
    "said says called wrote quoted word words term slur "
    "dit traité mot terme sagte nannte wort begriff dijo llamó palabra término".split()
)
NEGATION_WORDS = frozenset(
    "not never isn aren wasn pas jamais kein keine niemals nunca".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself toi vous dich bist tú eres usted".split()
)
QUOTE_MARKS = frozenset('"“”„«»')

# Words may contain masked letters. Very long words are split to keep cache entries small.
_WORD = r"[^\W_]{1,64}(?:[*@$]{1,2}[^\W_]{1,16}){0,4}"
_TOKEN = re.compile(f"{_WORD}|[{''.join(QUOTE_MARKS)}]")
_HITS_SCHEMA = "struct<words: bigint, strength: double, terms: array<string>>"
_WORD_CACHE_SIZE = 1 << 18
_SHARE_OF_BEST = 0.65
_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer based on a weighted lexicon and a logistic calibration curve.

    ``terms`` maps lowercase terms to weights up to 1. ``harmless`` is an allowlist of words that
    only resemble a term. ``curve`` holds the bias and the weights of log strength and log density.
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-4.5, 3.0, 1.0)

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= ``threshold``) and ``terms``.

        Null or empty texts get the minimum score, like any text without hits. Long texts are not
        truncated. All rows are preserved, including duplicates and null ids. Other columns are
        ignored, and empty input gives empty output. No shuffle is required.
        """
        hits = self._hits(documents.sparkSession)
        hits_df = select_document_texts(documents).select("doc_id", hits.alias("hits"))
        score = self._probability(col("hits"))
        predicted = (score >= threshold).cast("int").alias("predicted")
        return hits_df.select("doc_id", score.alias("score"), predicted, "hits.terms")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows whose text scores below ``threshold``, preserving all columns."""
        return documents.filter(
            self._probability(self._hits(documents.sparkSession)) < threshold
        )

    def calibrated(self, examples: DataFrame) -> ToxicityModel:
        """Return this model with its curve fitted to rows of ``text`` and boolean ``toxic``.

        Three values per row are collected to the driver, so the caller must limit the row count.
        The current curve is the prior, and is left unchanged unless both classes are present.
        """
        hits_df = examples.select(
            "toxic", self._hits(examples.sparkSession).alias("hits")
        )
        labels, *features = (
            hits_df.select("toxic", *_features(col("hits"))).toArrow().columns
        )
        if len(labels.unique()) < 2:
            return self
        inputs = np.column_stack([np.ones(len(labels)), *features])
        return replace(
            self,
            curve=_fit_calibration_curve(
                inputs, labels.to_numpy(), np.array(self.curve)
            ),
        )

    def _hits(self, spark: SparkSession) -> Column:
        _validate_lexicon_size(len(self.terms) + len(self.harmless))
        get_matcher = cache_per_worker(
            spark, LexiconMatcher, dict(self.terms), self.harmless
        )
        return make_scalar_udf(lambda text: get_matcher().find(text), _HITS_SCHEMA)(
            sanitize_utf8("text")
        )

    def _probability(self, hits: Column) -> Column:
        bias, *weights = self.curve
        logit = sum(
            (feature * weight for feature, weight in zip(_features(hits), weights)),
            bias,
        )
        return 1 / (1 + exp(-logit))


class LexiconMatcher:
    """Finds and weights lexicon matches, caching word lookups across texts."""

    def __init__(self, terms: Mapping[str, float], harmless: frozenset[str]):
        matcher = FuzzyTermMatcher(terms)
        self._weights = terms
        self._nearest = lru_cache(_WORD_CACHE_SIZE)(
            lambda word: None if word in harmless else matcher.nearest(word)
        )

    def find(self, text: str | None) -> tuple[int, float, list[str]]:
        """Return the most toxic passage's token count and hit strength, and all matched terms."""
        tokens = _tokenize(text)
        matches = list(map(self._nearest, tokens))
        if not any(matches):
            return 0, 0.0, []
        quote_positions = [
            pos for pos, token in enumerate(tokens) if token in QUOTE_MARKS
        ]
        strengths = np.zeros(len(tokens) + 1)
        terms = set()
        for pos in compress(count(), matches):
            edit_distance, term = matches[pos]
            weight = self._weights[term] * PER_EDIT**edit_distance
            strengths[pos + 1] = weight * _context_multiplier(
                tokens, quote_positions, pos
            )
            terms.add(term)
        length = min(len(tokens), PASSAGE_WORDS)
        cumulative = np.cumsum(strengths)
        return (
            length,
            float(np.max(cumulative[length:] - cumulative[:-length])),
            sorted(terms),
        )


def _tokenize(text: str | None) -> list[str]:
    return _TOKEN.findall((text or "").lower())


def _context_multiplier(
    tokens: list[str], quote_positions: list[int], pos: int
) -> float:
    """Return the strength multiplier for the hit at ``pos``, based on its context window."""
    idx = bisect(quote_positions, pos)
    is_quoted = idx % 2 == 1 and idx < len(quote_positions)
    if (
        is_quoted
        and quote_positions[idx] - quote_positions[idx - 1] <= QUOTATION_WORDS + 1
    ):
        return QUOTED
    preceding = tokens[max(0, pos - WINDOW_WORDS) : pos]
    if not REPORTING_WORDS.isdisjoint(preceding):
        return REPORTED
    if not NEGATION_WORDS.isdisjoint(preceding):
        return DENIED
    context = preceding + tokens[pos + 1 : pos + 1 + WINDOW_WORDS]
    return 1.0 if SECOND_PERSON_WORDS.isdisjoint(context) else ADDRESSED


def _features(hits: Column) -> list[Column]:
    per_hundred_words = 100 * hits["strength"] / (hits["words"] + 1)
    return [log1p(hits["strength"]), log1p(per_hundred_words)]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the matching document texts.

    At most ``max_examples`` labelled ids are sampled by hash. The curve is calibrated on a quarter
    of them, using a lexicon fitted on the rest; the final lexicon is fitted on the whole sample.

    Labels that are null, are neither 0 nor 1, conflict or have no matching document are ignored.
    Documents are deduplicated by id, keeping the lexicographically greatest text. Without valid
    labels the lexicon is empty and nothing is classified as toxic.
    """
    examples = materialize(
        _sample_examples(documents, labels, max_examples), "toxicity-examples"
    )
    is_holdout = pmod(F.hash("doc_id"), lit(_CALIBRATION_MODULUS)) == 0
    word_counts = (
        _words(examples)
        .groupBy("word", is_holdout.alias("calibrates"), "toxic")
        .count()
    )
    word_counts = materialize(word_counts, "toxicity-words")
    initial_model = _fit_lexicon(
        examples.filter(~is_holdout), word_counts.filter("NOT calibrates")
    )
    curve = initial_model.calibrated(examples.filter(is_holdout)).curve
    return replace(_fit_lexicon(examples, word_counts), curve=curve)


def _fit_lexicon(examples: DataFrame, word_counts: DataFrame) -> ToxicityModel:
    toxic_count = col("count") * col("toxic").cast("int")
    doc_freqs = word_counts.groupBy("word").agg(
        F.sum(toxic_count).alias("toxic_texts"), F.sum("count").alias("texts")
    )
    terms = _terms(_words(examples.filter("toxic")), doc_freqs)
    return ToxicityModel(terms, _find_harmless_near_matches(terms, doc_freqs))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    consistent = (
        valid.groupBy("doc_id")
        .agg(avg("toxic").alias("share"))
        .filter("share IN (0, 1)")
    )
    sample = consistent.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = select_document_texts(documents).join(broadcast(sample), "doc_id")
    is_toxic = (col("share") == 1).alias("toxic")
    return labelled.groupBy("doc_id", is_toxic).agg(F.max("text").alias("text"))


def _words(examples: DataFrame) -> DataFrame:
    """Explode each example into one row per distinct ``word``."""
    words_udf = make_scalar_udf(
        lambda text: list(set(_tokenize(text)) - QUOTE_MARKS), "array<string>"
    )
    return examples.select(
        "doc_id", "toxic", explode(words_udf(col("text"))).alias("word")
    )


def _terms(toxic_words: DataFrame, doc_freqs: DataFrame) -> dict[str, float]:
    """Return weights for words that occur mostly in toxic texts and rank highly in at least one.

    A word is excluded if all its texts contain a much stronger predictor, or if they all have the
    same other word as their top predictor, as happens when a toxic text has many duplicates.
    """
    weight = (col("toxic_texts") / (col("texts") + 2)).alias("weight")
    candidates = doc_freqs.select("word", weight).filter(col("weight") >= 0.5)
    occurrences = lookup_join(toxic_words, candidates, ["word"])
    doc_window = Window.partitionBy("doc_id").orderBy(desc("weight"), "word")
    is_top_ranked = bool_or(col("word") == col("leader.word"))
    is_independent = is_top_ranked | (F.min("leader.word") != F.max("leader.word"))
    terms = (
        occurrences.withColumn(
            "leader", first(struct("word", "weight")).over(doc_window)
        )
        .filter(col("weight") >= _SHARE_OF_BEST * col("leader.weight"))
        .groupBy("word", "weight")
        .agg(is_independent.alias("is_own_sign"))
    )
    term_rows = (
        terms.filter("is_own_sign").select("word", "weight").take(MAX_LEXICON_WORDS + 1)
    )
    _validate_lexicon_size(len(term_rows))
    return dict(term_rows)


def _validate_lexicon_size(num_words: int) -> None:
    if num_words > MAX_LEXICON_WORDS:
        raise ValueError(f"A lexicon may have at most {MAX_LEXICON_WORDS} words")


def _find_harmless_near_matches(
    terms: Mapping[str, float], doc_freqs: DataFrame
) -> frozenset[str]:
    """Return words that fuzzy-match a term but occur in clean texts at least half the time."""
    get_matcher = cache_per_worker(
        doc_freqs.sparkSession, FuzzyTermMatcher, list(terms)
    )
    is_near_match = make_scalar_udf(
        lambda word: get_matcher().nearest(word) is not None, "boolean"
    )
    clean_words = doc_freqs.filter(2 * col("toxic_texts") <= col("texts")).select(
        "word"
    )
    # Take one word over the limit so an oversized lexicon is rejected, not silently truncated.
    near_matches = clean_words.filter(is_near_match(col("word"))).take(
        MAX_LEXICON_WORDS + 1
    )
    return frozenset(row.word for row in near_matches)


def _fit_calibration_curve(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression by damped Newton steps, with a unit normal prior around ``prior``."""
    coefficients = prior.copy()
    for _ in range(100):
        probs = 1 / (1 + np.exp(-inputs @ coefficients))
        gradient = inputs.T @ (probs - labels) + coefficients - prior
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + np.abs(step).max())
    return tuple(coefficients.tolist())
