"""Text rules shared by scoring, search and the word cloud, as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    substring,
    when,
)

WORD_PATTERN = r"[\p{L}\p{N}]+"

_WORD_CHAR = r"[\p{L}\p{N}_]"
_TOKEN_END = r"(?![\p{L}\p{N}_'])"
_NUMBER = rf"\p{{N}}++(?:'s)?{_TOKEN_END}"
_WORD_WITHOUT_POSSESSIVE = (
    rf"({_WORD_CHAR}++(?:'(?!s{_TOKEN_END}){_WORD_CHAR}*+)*+)(?:'s)?"
)

_UTC_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z\z"


def has_text(text: Column) -> Column:
    """True unless the text is null, empty or only Unicode white space. Never null."""
    return text.isNotNull() & text.rlike(r"\P{IsWhite_Space}")


def words(text: Column) -> Column:
    """The longest runs of letters and digits in the lower-cased text, in order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def tokenize_for_word_cloud(text: Column) -> Column:
    """The word cloud's tokens, in order.

    They are lower-cased runs of letters, digits, underscores and apostrophes, without leading
    apostrophes and one trailing ``'s``. Plain numbers are left out.
    """
    pattern = lit(f"{_NUMBER}|{_WORD_WITHOUT_POSSESSIVE}")
    return array_remove(regexp_extract_all(lower(text), pattern, 1), "")


def looks_plural(word: Column) -> Column:
    """Whether a word ends in exactly one ``s``."""
    return word.endswith("s") & ~word.endswith("ss")


def singularize(word: Column) -> Column:
    """The word without its plural ``s``, if it has one."""
    return when(looks_plural(word), left(word, length(word) - 1)).otherwise(word)


def parse_publication_date(time: Column) -> Column:
    """The date of a real ``YYYY-MM-DDThh:mm:ss[.fraction]Z`` time; null for anything else."""
    return when(time.rlike(_UTC_TIME), substring(time, 1, 10).try_cast("date"))
