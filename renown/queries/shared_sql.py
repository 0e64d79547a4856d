"""Common table expressions (CTEs) and column expressions shared by the DuckDB queries."""

SENTIMENT_COUNT_AGGS = """
    count(*) AS total,
    count(*) FILTER (sentiment = 1) AS pos_count,
    count(*) FILTER (sentiment = 0) AS neg_count"""

VERDICT_COLOR = "CASE WHEN pos_count > neg_count THEN 'green' ELSE 'red' END"

HAS_TEXT = r"regexp_matches(text, '[^\t-\r\x{85}\p{Z}]')"

PUBLISHED_ON = r"""
    CASE WHEN regexp_full_match(updated_at,
                  '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')
              AND updated_at NOT LIKE '0000%'
         THEN try_cast(updated_at[:10] AS DATE) END"""

REQUESTS_CTE = """
requests AS (
    SELECT *, coalesce(product_name, default_product, 'samsung S24') AS product
    FROM product_requests
)"""

DECODED_CTE = """
documents_on_topic AS (
    SELECT partition_no, record_offset,
           try_cast(try(decode(record_key)) AS JSON) AS k,
           try_cast(try(decode(record_value)) AS JSON) AS v
    FROM topic_records
),
decoded AS (
    SELECT partition_no, record_offset,
           CASE WHEN json_type(k, '$.index') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(k ->> '$.index' AS BIGINT) END AS seq,
           CASE WHEN seq IS NOT NULL
                THEN coalesce(k ->> '$.product', 'DefaultProduct') END AS product,
           CASE WHEN seq IS NULL THEN NULL
                WHEN json_type(k, '$.run_id') IN ('BIGINT', 'UBIGINT')
                THEN coalesce(try_cast(k ->> '$.run_id' AS BIGINT), 0) ELSE 0 END AS run_id,
           v ->> '$.text' AS text, v ->> '$.country' AS country, v ->> '$.updated_at' AS updated_at,
           coalesce(seq IS NOT NULL AND json_type(v) = 'OBJECT', false) AS is_valid
    FROM documents_on_topic
),
valid_records AS (SELECT * EXCLUDE (is_valid) FROM decoded WHERE is_valid)"""

LATEST_RUN_CTE = f"""{DECODED_CTE},
latest AS (
    SELECT * FROM valid_records
    QUALIFY run_id = max(run_id) OVER (PARTITION BY product)
        AND row_number() OVER (
                PARTITION BY product, run_id, seq ORDER BY record_offset DESC, partition_no DESC
            ) = 1
)"""


def tokenize_sql(column: str) -> str:
    """Return a SQL expression that splits ``column`` into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower({column}), '[\p{{L}}\p{{N}}]+')"


def scored(source: str) -> str:
    """Build the ``scored`` CTE, which adds ``score`` and ``sentiment`` columns to ``source``."""
    return f"""
text_scores AS (
    SELECT text, sum(weight) AS weight_sum
    FROM (SELECT text, unnest({tokenize_sql("text")}) AS token
          FROM (SELECT DISTINCT text FROM {source}))
    JOIN lexicon USING (token)
    GROUP BY text
),
scored AS (
    SELECT {source}.*,
           CASE WHEN {HAS_TEXT} THEN coalesce(weight_sum, 0)::BIGINT END AS score,
           (score > 0)::INTEGER AS sentiment
    FROM {source} LEFT JOIN text_scores USING (text)
)"""


def term_counts(source: str, group_by: str = "product") -> str:
    """Build the ``occurrences`` and ``frequencies`` CTEs, which count terms per group."""
    return rf"""
token_lists AS (
    SELECT {group_by}, row_number() OVER () AS comment_no,
           list_filter(
               list_transform(
                   regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_'']+'),
                   lambda run: regexp_replace(ltrim(run, ''''), '''s$', '')),
               lambda token: NOT regexp_full_match(token, '\p{{N}}*')) AS tokens
    FROM {source}
),
kept_words AS MATERIALIZED (
    SELECT *, CASE WHEN word LIKE '%s' AND word NOT LIKE '%ss' THEN left(word, -1) END AS stem
    FROM (SELECT {group_by}, comment_no, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos
          FROM token_lists)
    WHERE word NOT IN (SELECT token FROM lexicon WHERE stop_word)
),
occurrences AS (
    SELECT {group_by}, comment_no, pos, coalesce(singular, word) AS term
    FROM kept_words
    LEFT JOIN (SELECT DISTINCT {group_by}, word AS stem, word AS singular FROM kept_words)
        USING ({group_by}, stem)
),
frequencies AS (SELECT {group_by}, term, count(*) AS frequency FROM occurrences GROUP BY ALL)"""


def rank_terms_sql(source: str, group_by: str = "product") -> str:
    """Build a query for the 200 most frequent terms per group in ``source``."""
    return f"""
SELECT {group_by}, term,
       row_number() OVER (PARTITION BY {group_by} ORDER BY frequency DESC, term)::INTEGER
           AS term_rank,
       frequency, frequency / max(frequency) OVER (PARTITION BY {group_by}) AS weight
FROM {source}
QUALIFY term_rank <= 200"""
