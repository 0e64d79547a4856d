"""Allow and block rules for URLs, matched through hashed host-suffix and path-prefix expressions.

Each URL is expanded into candidate lookup expressions, such as ``org/`` and ``example.org/en/``.
These are joined to the rules on a short SHA-256 prefix, matches are verified against the full
digest, and the longest rule takes precedence. Matching uses only native DataFrame expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    flatten,
    get,
    inline,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    translate,
)

from renown.operators.joins import lookup_join
from renown.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
# Bounds the number of distinct host depths and path lengths, which are inlined in the query plan.
MAX_RULE_CHARS = 8192
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``page_id`` and ``url``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule wins; ties go to block rules, then to the rule that
    sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. All rows
    are preserved, including duplicates and null ids. Other columns are ignored. A rule without a
    host or a valid verdict is ignored, and one without a path matches every path.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be between 1 and 7")
    index = materialize(_build_rule_index(rules, prefix_bytes), "url-rules")
    host, path = (
        regexp_extract(
            coalesce(col("url").cast("string"), lit("")), _HOST_AND_PATH, group
        )
        for group in (1, 2)
    )
    # Group duplicates per input partition, so all copies of a row are never exploded at once.
    group_cols = ["page_id", "host", "path", "task"]
    expressions = (
        pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
        .withColumn("task", spark_partition_id())
        .select(
            *group_cols,
            posexplode_outer(_lookup_expressions(*_collect_rule_lengths(index))).alias(
                "nth", "text"
            ),
        )
        .select(*group_cols, "nth", sha2("text", 256).alias("own_digest"))
        .withColumn("prefix", _hash_prefix("own_digest", prefix_bytes))
    )
    matched_rule = get(
        F.filter("rules", lambda rule: rule["digest"] == col("own_digest")), 0
    )
    is_first = coalesce("nth", lit(0)) == 0
    best_matches = (
        lookup_join(expressions, index.select("prefix", "rules"), ["prefix"], "left")
        .withColumn("match", matched_rule)
        .filter(is_first | col("match").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.max("match.precedence").alias("best"), count_if(is_first).alias("copies")
        )
    )
    exploded = best_matches.withColumn("copy", explode(sequence(lit(1), "copies")))
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return exploded.select("page_id", "host", "path", "best.rule", verdict)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _hash_prefix(digest: Column | str, prefix_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("bigint")


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return one row per hash ``prefix``, with the few deduplicated ``rules`` that share it."""
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    distinct_rules = valid_rules.groupBy(
        _lower_ascii("host").alias("host"), coalesce("path", lit("")).alias("path")
    ).agg(F.max("verdict").alias("verdict"))
    rule = concat("host", "path")
    entry = struct(
        sha2(rule, 256).alias("digest"),
        struct(F.length(rule).alias("chars"), "verdict", rule.alias("rule")).alias(
            "precedence"
        ),
        size(split("host", r"\.")).alias("depth"),
        F.length("path").alias("path_chars"),
    )
    prefix = _hash_prefix(sha2(rule, 256), prefix_bytes).alias("prefix")
    return distinct_rules.groupBy(prefix).agg(collect_list(entry).alias("rules"))


def _collect_rule_lengths(index: DataFrame) -> tuple[list[int], list[int]]:
    """Collect the distinct host depths (label counts) and path lengths of the rules."""
    error_message = lit(f"A rule may have at most {MAX_RULE_CHARS} characters")
    size_check = assert_true(
        col("precedence.chars") <= MAX_RULE_CHARS, error_message
    ).isNull()
    entries = index.select(inline("rules")).filter(size_check)
    depths, lengths = entries.agg(
        collect_set("depth"), collect_set("path_chars")
    ).first()
    return sorted(depths), sorted(lengths)


def _lookup_expressions(depths: list[int], path_lengths: list[int]) -> Column:
    """Combine each ``host`` suffix with each ``path`` prefix, for the given depths and lengths."""
    labels = split("host", r"\.")
    suffixes = transform(
        F.filter(lit(depths).cast("array<int>"), lambda depth: depth <= size(labels)),
        lambda depth: array_join(F.slice(labels, -depth, depth), "."),
    )
    prefixes = transform(
        F.filter(
            lit(path_lengths).cast("array<int>"),
            lambda length: length <= F.length("path"),
        ),
        lambda length: left("path", length),
    )
    return flatten(
        transform(
            suffixes, lambda host: transform(prefixes, lambda path: concat(host, path))
        )
    )
