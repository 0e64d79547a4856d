"""DuckDB SQL equivalents of the store and request queries."""

from renown.queries.collection_sql import PUBLISHED_CTE
from renown.queries.shared_sql import (
    SENTIMENT_COUNT_AGGS,
    DECODED_CTE,
    LATEST_RUN_CTE,
    REQUESTS_CTE,
    scored,
)

_TOTALS_CTE = f"""{PUBLISHED_CTE}, {scored("published")},
collected AS (SELECT product, {SENTIMENT_COUNT_AGGS} FROM scored WHERE seq < 100 GROUP BY product),
in_store AS (SELECT product, {SENTIMENT_COUNT_AGGS} FROM stored_comments GROUP BY product)"""

RESOLVE_PRODUCT = f"""
WITH {REQUESTS_CTE}
SELECT request_id, product,
       CASE WHEN product_name IS NOT NULL THEN 'request'
            WHEN default_product IS NOT NULL THEN 'default' ELSE 'built_in' END AS resolved_by
FROM requests
"""

PENDING_PRODUCTS = f"""
WITH {REQUESTS_CTE}
SELECT product, count(*) AS request_count, min(requested_at) AS first_requested_at
FROM requests ANTI JOIN stored_comments USING (product) GROUP BY product
"""

STALE_PRODUCTS = f"""
WITH {REQUESTS_CTE}
SELECT product, max(finished_at) AS refreshed_at,
       date_sub('day', refreshed_at, TIMESTAMP '2024-07-01')::INTEGER AS age_days
FROM requests WHERE status = 'success' GROUP BY product HAVING age_days >= 15
"""

REQUEST_WAITS = """
SELECT requested_at::DATE AS requested_on, count(*) AS request_count,
       count(*) FILTER (status = 'success' AND epoch(finished_at - requested_at) <= 450) AS in_time,
       count(*) FILTER (status = 'success' AND epoch(finished_at - requested_at) > 450) AS too_late,
       count(*) FILTER (status = 'success' AND finished_at IS NULL) AS untimed,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status NOT IN ('success', 'failed')) AS unfinished
FROM product_requests WHERE product_name IS NOT NULL GROUP BY ALL
"""

PRODUCT_STORE_READ = """
SELECT product, seq, text, country, updated_at, sentiment
FROM stored_comments
WHERE product = (
    SELECT product FROM stored_comments GROUP BY product ORDER BY count(*) DESC, product LIMIT 1)
"""

UNION_COMMENTS = f"""
WITH {DECODED_CTE}
SELECT 'store' AS origin, product, seq, text, country, updated_at, sentiment FROM stored_comments
UNION ALL
SELECT 'topic', product, seq, text, country, updated_at, NULL FROM valid_records
"""

REPUTATION_REFRESH = f"""
WITH {LATEST_RUN_CTE}, {scored("latest")}
SELECT product, seq, text, country, updated_at, sentiment FROM scored
UNION ALL BY NAME
SELECT * FROM stored_comments ANTI JOIN latest USING (product)
"""

RESCORE_STORE = f"""
WITH earlier AS (SELECT product, text, sentiment AS previous FROM stored_comments),
{scored("earlier")}
SELECT product, count(*) AS total,
       count(*) FILTER (previous = 0 AND sentiment = 1) AS to_positive,
       count(*) FILTER (previous = 1 AND sentiment = 0) AS to_negative,
       count(*) FILTER (previous IS NULL AND sentiment IS NOT NULL) AS newly_scored,
       count(*) FILTER (previous IS NOT NULL AND sentiment IS NULL) AS newly_unscored,
       count(*) FILTER (sentiment = 1) AS pos_count, count(*) FILTER (sentiment = 0) AS neg_count
FROM scored GROUP BY product
"""

ON_DEMAND_REPUTATION = f"""
WITH {REQUESTS_CTE}, {_TOTALS_CTE}
SELECT product,
       CASE WHEN in_store.total > 0 THEN 'store'
            WHEN collected.total > 0 THEN 'collected' ELSE 'none' END AS served_from,
       coalesce(in_store.total, collected.total, 0) AS total,
       coalesce(in_store.pos_count, collected.pos_count, 0) AS pos_count,
       coalesce(in_store.neg_count, collected.neg_count, 0) AS neg_count
FROM (SELECT DISTINCT product FROM requests)
LEFT JOIN in_store USING (product) LEFT JOIN collected USING (product)
"""

SCHEDULED_REFRESH = f"""
WITH {_TOTALS_CTE},
due AS (
    SELECT product, product IN (SELECT product FROM search_responses) AS searched
    FROM ({STALE_PRODUCTS})
)
SELECT product,
       CASE WHEN NOT searched THEN 'skipped'
            WHEN collected.total > 0 THEN 'replaced' ELSE 'cleared' END AS outcome,
       coalesce(in_store.total, 0) AS rows_before,
       coalesce(if(searched, collected.total, in_store.total), 0) AS total,
       coalesce(if(searched, collected.pos_count, in_store.pos_count), 0) AS pos_count,
       coalesce(if(searched, collected.neg_count, in_store.neg_count), 0) AS neg_count
FROM due LEFT JOIN in_store USING (product) LEFT JOIN collected USING (product)
"""
