"""DuckDB SQL equivalents of the topic queries."""

from renown.queries.shared_sql import (
    VERDICT_COLOR,
    SENTIMENT_COUNT_AGGS,
    DECODED_CTE,
    LATEST_RUN_CTE,
    scored,
)

TOPIC_SCAN = """
SELECT partition_no, record_offset, sent_at, record_key, record_value FROM topic_records
"""

DECODE_RECORDS = f"""
WITH {DECODED_CTE}
SELECT partition_no, record_offset, product, run_id, seq, text, country, updated_at, is_valid
FROM decoded
"""

TOPIC_DELIVERY_AUDIT = f"""
WITH {DECODED_CTE},
compared AS (
    SELECT *, count(DISTINCT (text, country, updated_at)) FILTER (is_valid)
                  OVER (PARTITION BY product, run_id, seq) AS contents
    FROM decoded WHERE seq IS NOT NULL
)
SELECT product, run_id, count(*) AS records, count(*) FILTER (NOT is_valid) AS unreadable,
       count(DISTINCT seq) FILTER (is_valid) AS comments,
       records - unreadable - comments AS repeats,
       count(DISTINCT seq) FILTER (contents > 1) AS conflicts,
       coalesce(max(seq) FILTER (is_valid AND seq >= 0)
                - count(DISTINCT seq) FILTER (is_valid AND seq >= 0) + 1, 0) AS missing
FROM compared GROUP BY product, run_id
"""

SCORING_BUDGET = f"""
WITH {LATEST_RUN_CTE}
SELECT product, seq, run_id, text, country, updated_at
FROM latest QUALIFY row_number() OVER (PARTITION BY product ORDER BY seq) <= 100
"""

PROJECT_TEXT = f"WITH {DECODED_CTE} SELECT text FROM decoded"

SCORE_SENTIMENT = f"""
WITH {DECODED_CTE}, {scored("decoded")}
SELECT partition_no, record_offset, score, sentiment FROM scored
"""

PROJECT_SENTIMENT = f"SELECT sentiment FROM ({SCORE_SENTIMENT})"

TOPIC_COUNTRY_VERDICTS = f"""
WITH {LATEST_RUN_CTE}, {scored("latest")}
SELECT product, country, latitude, longitude, pos_count, neg_count, {VERDICT_COLOR} AS color
FROM (SELECT product, country, {SENTIMENT_COUNT_AGGS} FROM scored GROUP BY ALL) JOIN countries USING (country)
"""

VERDICT_CHANGES = f"""
WITH {LATEST_RUN_CTE}, {scored("latest")},
earlier AS (
    SELECT product, country, {SENTIMENT_COUNT_AGGS}, {VERDICT_COLOR} AS color
    FROM stored_comments GROUP BY product, country
),
later AS (SELECT product, country, {SENTIMENT_COUNT_AGGS}, {VERDICT_COLOR} AS color FROM scored GROUP BY product, country)
SELECT product, country, earlier.color AS old_color, later.color AS new_color,
       coalesce(earlier.pos_count, 0) AS old_pos, coalesce(earlier.neg_count, 0) AS old_neg,
       coalesce(later.pos_count, 0) AS new_pos, coalesce(later.neg_count, 0) AS new_neg
FROM earlier FULL JOIN later USING (product, country)
WHERE old_color IS DISTINCT FROM new_color
  AND country IN (SELECT country FROM countries)
  AND product IN (SELECT product FROM earlier INTERSECT SELECT product FROM later)
"""

VERDICT_HISTORY = f"""
WITH {DECODED_CTE},
delivered AS (
    SELECT *, dense_rank() OVER (PARTITION BY product ORDER BY run_id) AS run_no,
           run_id = max(run_id) OVER (PARTITION BY product) AS is_last
    FROM valid_records
    QUALIFY row_number() OVER (
        PARTITION BY product, run_id, seq ORDER BY record_offset DESC, partition_no DESC) = 1
),
{scored("delivered")},
verdicts AS (
    SELECT product, country, run_id, run_no, is_last, {SENTIMENT_COUNT_AGGS}, {VERDICT_COLOR} AS color
    FROM scored SEMI JOIN countries USING (country)
    GROUP BY product, country, run_id, run_no, is_last
),
starts AS (
    SELECT *, lag(color) OVER runs IS DISTINCT FROM color OR lag(run_no) OVER runs < run_no - 1
                  AS starts_period
    FROM verdicts WINDOW runs AS (PARTITION BY product, country ORDER BY run_no)
),
periods AS (
    SELECT *, count(*) FILTER (starts_period) OVER (PARTITION BY product, country ORDER BY run_no)
                  AS period_no
    FROM starts
)
SELECT product, country, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(*) AS run_count, color, bool_or(is_last) AS is_current
FROM periods GROUP BY product, country, color, period_no
"""
