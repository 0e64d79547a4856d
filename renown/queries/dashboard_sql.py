"""DuckDB SQL reference implementations of the dashboard queries."""

from renown.queries.shared_sql import (
    VERDICT_COLOR,
    SENTIMENT_COUNT_AGGS,
    PUBLISHED_ON,
    rank_terms_sql,
    term_counts,
)

_MARKERS_CTE = f"""
markers AS (
    SELECT *, {VERDICT_COLOR} AS color
    FROM (SELECT product, country, {SENTIMENT_COUNT_AGGS} FROM stored_comments GROUP BY ALL)
    JOIN countries USING (country)
)"""

_PHRASES_CTE = f"""{term_counts("stored_comments")},
pairs AS (
    SELECT one.product, one.term AS term_a, two.term AS term_b, count(*) AS k
    FROM occurrences one
    JOIN occurrences two ON two.comment_no = one.comment_no AND two.pos = one.pos + 1
    GROUP BY ALL
),
cells AS (
    SELECT product, term_a, term_b, k,
           unnest([k, a - k, b - k, n - a - b + k]) AS seen,
           unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS expected
    FROM pairs
    JOIN (SELECT product, term AS term_a, frequency AS a FROM frequencies) USING (product, term_a)
    JOIN (SELECT product, term AS term_b, frequency AS b FROM frequencies) USING (product, term_b)
    JOIN (SELECT product, sum(frequency) AS n FROM frequencies GROUP BY product) USING (product)
),
phrases AS (
    SELECT product, term_a, term_b, term_a || ' ' || term_b AS phrase, k AS frequency,
           2 * sum(CASE WHEN seen > 0 AND expected > 0 THEN seen * ln(seen / expected) END) AS score
    FROM cells GROUP BY product, term_a, term_b, k HAVING min(seen) >= 0 AND score > 30
)"""

REPUTATION_TOTALS = (
    f"SELECT product, {SENTIMENT_COUNT_AGGS} FROM stored_comments GROUP BY product"
)

DISTINCT_COUNTRIES = """
SELECT *, list_pos = 1 AS is_default
FROM (SELECT product, country, min(seq) AS first_seq,
             row_number() OVER (PARTITION BY product ORDER BY min(seq))::INTEGER AS list_pos
      FROM stored_comments WHERE country IS NOT NULL GROUP BY product, country)
"""

FILTER_COMMENTS = """
SELECT 'country' AS filter_name, * FROM stored_comments WHERE country = 'France'
UNION ALL SELECT 'sentiment', * FROM stored_comments WHERE sentiment = 0
UNION ALL SELECT 'both', * FROM stored_comments WHERE country = 'France' AND sentiment = 0
"""

SENTIMENT_LABELS = """
SELECT product, seq, sentiment,
       CASE WHEN sentiment = 1 THEN 'positive' WHEN sentiment <> 1 THEN 'negative' END
           AS class_name,
       CASE sentiment WHEN 1 THEN 'green' WHEN 0 THEN 'red' END AS color
FROM stored_comments
"""

COUNTRY_COORDINATES = """
SELECT product, seq, country, latitude, longitude
FROM stored_comments JOIN countries USING (country)
"""

SENTIMENT_DISTRIBUTION = """
SELECT product, country, sentiment, if(sentiment = 1, 'positive', 'negative') AS class_name,
       if(sentiment = 1, 'green', 'red') AS color, count(*) AS comment_count,
       count(*) / sum(count(*)) OVER (PARTITION BY product, country) AS share
FROM stored_comments WHERE country IS NOT NULL AND sentiment IN (0, 1)
GROUP BY product, country, sentiment
"""

COUNTRY_REPUTATION = rf"""
WITH {_MARKERS_CTE}
SELECT product, country, latitude, longitude, pos_count, neg_count, color,
       country || ': Positive - ' || pos_count || ', Negative - ' || neg_count AS popup,
       regexp_replace(latitude || ',' || longitude, '\.0\b', '', 'g') AS search_point
FROM markers
"""

MARKER_TEXT = (
    f"SELECT product, country, popup, search_point FROM ({COUNTRY_REPUTATION})"
)

COUNTRY_LEADERBOARD = f"""
WITH {_MARKERS_CTE}
SELECT country, color,
       row_number() OVER (
           PARTITION BY country, color ORDER BY if(color = 'green', -margin, margin), product
       )::INTEGER AS place,
       product, pos_count, neg_count, margin
FROM (SELECT *, pos_count - neg_count AS margin FROM markers) QUALIFY place <= 10
"""

REPUTATION_TREND = f"""
WITH months AS (
    SELECT product, strftime({PUBLISHED_ON}, '%Y-%m') AS published_month, {SENTIMENT_COUNT_AGGS}
    FROM stored_comments GROUP BY ALL
)
SELECT *, CASE WHEN published_month IS NOT NULL
               THEN sum(pos_count) OVER so_far / nullif(sum(pos_count + neg_count) OVER so_far, 0)
          END AS running_share
FROM months WINDOW so_far AS (PARTITION BY product ORDER BY published_month NULLS LAST)
"""

PRODUCT_CORPUS = """
SELECT product, piece_no, count(*)::INTEGER AS text_count,
       string_agg(text, ' ' ORDER BY seq) AS corpus
FROM (SELECT *, (row_number() OVER (PARTITION BY product ORDER BY seq) - 1) // 100 AS piece_no
      FROM stored_comments WHERE text IS NOT NULL)
GROUP BY product, piece_no
"""

TERM_FREQUENCIES = f"WITH {term_counts('stored_comments')} SELECT * FROM frequencies"

TERM_COLLOCATIONS = (
    f"WITH {_PHRASES_CTE} SELECT product, phrase, frequency, score FROM phrases"
)

TOP_TERMS = f"""
WITH {_PHRASES_CTE},
used AS (
    SELECT product, term, sum(frequency) AS in_phrases
    FROM (SELECT product, unnest([term_a, term_b]) AS term, frequency FROM phrases) GROUP BY ALL
),
candidates AS (
    SELECT product, phrase AS term, frequency FROM phrases
    UNION ALL
    SELECT product, term, (frequency - coalesce(in_phrases, 0))::BIGINT AS remaining
    FROM frequencies LEFT JOIN used USING (product, term) WHERE remaining > 0
)
{rank_terms_sql("candidates")}
"""

PRAISE_AND_COMPLAINT_TERMS = f"""
WITH classified AS (SELECT * FROM stored_comments WHERE sentiment IN (0, 1)),
{term_counts("classified", "product, sentiment")}
{rank_terms_sql("frequencies", "product, sentiment")}
"""

DASHBOARD_BUILD = f"""
WITH {_MARKERS_CTE},
totals AS (
    SELECT product, {SENTIMENT_COUNT_AGGS}, count(DISTINCT country) AS country_count,
           arg_min(country, seq) FILTER (country IS NOT NULL) AS default_country
    FROM stored_comments GROUP BY product
)
SELECT totals.*, count(*) FILTER (color = 'green') AS green_markers,
       count(*) FILTER (color = 'red') AS red_markers, term AS top_term
FROM totals LEFT JOIN markers USING (product)
LEFT JOIN (SELECT product, term FROM ({TOP_TERMS}) WHERE term_rank = 1) USING (product)
GROUP BY ALL
"""

PRODUCT_DASHBOARD = f"""
WITH listed AS ({DISTINCT_COUNTRIES}),
panels AS (
    SELECT product, 'totals' AS panel, unnest(['total', 'positive', 'negative']) AS item,
           unnest([total, pos_count, neg_count]) AS amount
    FROM ({REPUTATION_TOTALS})
    UNION ALL BY NAME
    SELECT product, 'countries' AS panel, country AS item, list_pos AS place FROM listed
    UNION ALL BY NAME
    SELECT product, 'donut' AS panel, class_name AS item, comment_count AS amount, share, color
    FROM ({SENTIMENT_DISTRIBUTION}) JOIN listed USING (product, country) WHERE is_default
    UNION ALL BY NAME
    SELECT product, 'map' AS panel, country AS item, color, latitude, longitude, popup
    FROM ({COUNTRY_REPUTATION})
    UNION ALL BY NAME
    SELECT product, 'cloud' AS panel, term AS item, term_rank AS place, frequency AS amount,
           weight AS share
    FROM ({TOP_TERMS})
)
SELECT product, panel, item, place, amount, share, color, latitude, longitude, popup
FROM panels
WHERE product = (
    SELECT product FROM stored_comments GROUP BY product ORDER BY count(*) DESC, product LIMIT 1)
"""
