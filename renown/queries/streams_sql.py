"""DuckDB SQL queries that reproduce the final output of the streaming jobs."""

from renown.queries.collection_sql import COMMENT_THREADS_FLATTEN
from renown.queries.shared_sql import (
    VERDICT_COLOR,
    SENTIMENT_COUNT_AGGS,
    DECODED_CTE,
    PUBLISHED_ON,
    REQUESTS_CTE,
    rank_terms_sql,
    scored,
    term_counts,
)
from renown.queries.store_sql import REPUTATION_REFRESH

STREAM_COMMENT_INGEST = COMMENT_THREADS_FLATTEN

STREAM_STORE_REFRESH = REPUTATION_REFRESH

STREAM_SCORING = f"""
WITH {DECODED_CTE}, {scored("valid_records")}
SELECT partition_no, record_offset, product, run_id, seq, text, country, updated_at, sentiment
FROM scored
"""

STREAM_DROP_REDELIVERIES = f"""
WITH {DECODED_CTE}
SELECT DISTINCT product, run_id, seq, text, country, updated_at FROM valid_records
"""

STREAM_COUNTRY_REPUTATION = f"""
WITH {DECODED_CTE}, {scored("valid_records")}
SELECT product, run_id, country, {SENTIMENT_COUNT_AGGS}, {VERDICT_COLOR} AS color
FROM scored SEMI JOIN countries USING (country) GROUP BY product, run_id, country
"""

STREAM_DAILY_SENTIMENT = f"""
WITH {DECODED_CTE}, {scored("valid_records")}
SELECT product, {PUBLISHED_ON} AS published_on, {SENTIMENT_COUNT_AGGS}
FROM scored WHERE published_on IS NOT NULL GROUP BY ALL
"""

STREAM_TOP_TERMS = f"""
WITH {DECODED_CTE}, {term_counts("valid_records")}
SELECT * EXCLUDE (weight) FROM ({rank_terms_sql("frequencies")})
"""

STREAM_REQUEST_TRIGGERS = f"""
WITH {REQUESTS_CTE}
SELECT product, count(*) AS request_count, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at
FROM requests ANTI JOIN stored_comments USING (product) GROUP BY product
"""
