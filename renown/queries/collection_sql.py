"""DuckDB SQL reference implementations of the collection queries."""

from renown.queries.shared_sql import VERDICT_COLOR, REQUESTS_CTE, scored, tokenize_sql

_HITS_CTE = """
searches AS (
    SELECT product, country, try_cast(body AS JSON) AS document
    FROM search_responses
    QUALIFY row_number() OVER (
        PARTITION BY product, country ORDER BY fetched_at DESC, response_id DESC) = 1
),
all_hits AS (
    SELECT product, country, video_rank, entry ->> '$.id.videoId' AS video_id
    FROM (SELECT product, country, unnest(document -> '$.items[*]') AS entry,
                 generate_subscripts(document -> '$.items[*]', 1)::INTEGER AS video_rank
          FROM searches)
    WHERE video_id IS NOT NULL
),
hits AS (SELECT all_hits.*, country_ord FROM all_hits JOIN countries USING (country))"""

_COMMENTS_CTE = """
current_pages AS (
    SELECT video_id, page_no, page_token, error, try_cast(body AS JSON) AS document
    FROM comment_pages
    QUALIFY row_number() OVER (
        PARTITION BY video_id, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
all_comments AS (
    SELECT video_id, page_no, item_pos,
           entry ->> '$.snippet.topLevelComment.snippet.publishedAt' AS updated_at,
           entry ->> '$.snippet.topLevelComment.snippet.textOriginal' AS text
    FROM (SELECT video_id, page_no, unnest(document -> '$.items[*]') AS entry,
                 generate_subscripts(document -> '$.items[*]', 1)::INTEGER AS item_pos
          FROM current_pages WHERE error IS NULL)
),
outcomes AS (
    SELECT video_id, min(page_no) FILTER (error IS NOT NULL) AS first_failed,
           CASE WHEN bool_or(contains(error, 'commentsDisabled')) THEN 'disabled'
                WHEN count(error) > 0 THEN 'partial' ELSE 'ok' END AS outcome
    FROM current_pages GROUP BY video_id
),
kept_pages AS (
    SELECT video_id, page_no FROM current_pages JOIN outcomes USING (video_id)
    WHERE outcome = 'ok' OR (outcome = 'partial' AND page_no < first_failed)
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY page_no, item_pos) AS comment_no
    FROM all_comments JOIN kept_pages USING (video_id, page_no)
),
video_sizes AS (SELECT video_id, count(*) AS size FROM kept GROUP BY video_id)"""

PUBLISHED_CTE = f"""{_HITS_CTE}, {_COMMENTS_CTE},
offers AS (
    SELECT *, sum(offered) OVER (PARTITION BY product, country ORDER BY video_rank) - offered < 20
              AS taken
    FROM (SELECT hits.*, least(coalesce(size, 0), 20) AS offered
          FROM hits LEFT JOIN video_sizes USING (video_id) WHERE video_rank <= 5)
),
published AS (
    SELECT product, 1::BIGINT AS run_id,
           row_number() OVER (PARTITION BY product ORDER BY country_ord, video_rank, comment_no) - 1
               AS seq,
           country, updated_at, text
    FROM offers JOIN kept USING (video_id) WHERE taken AND comment_no <= 20
)"""

_MATCHES_CTE = f"""{REQUESTS_CTE},
nearby AS (
    SELECT DISTINCT country, video_id, title, relevance,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(v.latitude - c.latitude) / 2) ** 2
               + cos(radians(v.latitude)) * cos(radians(c.latitude))
                 * sin(radians(v.longitude - c.longitude) / 2) ** 2))) AS distance_km
    FROM videos v JOIN countries c ON abs(v.latitude - c.latitude) < 1
    WHERE abs(v.latitude) <= 90 AND abs(v.longitude) <= 180
),
name_words AS (SELECT DISTINCT product, unnest({tokenize_sql("product")}) AS word FROM requests),
matches AS (
    SELECT product, country, video_id, distance_km, relevance
    FROM (SELECT *, count(*) OVER (PARTITION BY product) AS needed FROM name_words)
    JOIN (SELECT *, unnest({tokenize_sql("title")}) AS word FROM nearby) USING (word)
    WHERE distance_km <= 100
    GROUP BY ALL HAVING count(DISTINCT word) = max(needed)
),
best_matches AS (
    SELECT product, country,
           row_number() OVER (
               PARTITION BY product, country
               ORDER BY CASE WHEN NOT isnan(relevance) THEN relevance END DESC NULLS LAST, video_id
           )::INTEGER AS video_rank,
           video_id, relevance
    FROM matches QUALIFY video_rank <= 5
)"""

_COMMENT_COUNT_AGGS = f"""
    count(item_pos) AS total,
    count(*) FILTER (sentiment = 1) AS pos_count,
    count(*) FILTER (sentiment = 0) AS neg_count,
    {VERDICT_COLOR} AS color"""

SEARCH_RESULTS_FLATTEN = f"WITH {_HITS_CTE} SELECT * FROM all_hits"

COMMENT_THREADS_FLATTEN = f"WITH {_COMMENTS_CTE} SELECT * FROM all_comments"

DROP_FAILED_VIDEOS = f"""
WITH {_COMMENTS_CTE}
SELECT video_id, outcome, count(page_no) AS pages_kept, coalesce(max(size), 0) AS comments_kept
FROM outcomes LEFT JOIN kept_pages USING (video_id) LEFT JOIN video_sizes USING (video_id)
GROUP BY video_id, outcome
"""

CAP_COMMENTS_PER_VIDEO = f"""
WITH {_COMMENTS_CTE}
SELECT video_id, comment_no::INTEGER AS comment_no, page_no, item_pos, updated_at, text
FROM kept WHERE comment_no <= 20
"""

PAGE_TOKEN_CHAINS = f"""
WITH RECURSIVE {_COMMENTS_CTE},
outline AS (
    SELECT video_id, page_no, page_token, document ->> '$.nextPageToken' AS next_token,
           json_array_length(document, '$.items')::BIGINT AS entries,
           CASE WHEN error IS NOT NULL THEN 'error'
                WHEN json_type(document, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
           END AS failure
    FROM current_pages
),
linked AS (
    SELECT *, (SELECT min(page_no) FROM outline answer
               WHERE answer.video_id = page.video_id AND answer.page_token = page.next_token)
              AS next_no
    FROM outline page
),
walk(video_id, wanted, seen, comments_read, resume_token) AS (
    SELECT DISTINCT video_id, 1, []::INTEGER[], 0::BIGINT, NULL::VARCHAR FROM outline
    UNION ALL
    SELECT walk.video_id, next_no, list_append(seen, page_no), comments_read + entries, next_token
    FROM walk JOIN linked ON linked.video_id = walk.video_id AND page_no = wanted
    WHERE failure IS NULL AND NOT list_contains(seen, page_no)
)
SELECT walk.video_id,
       CASE WHEN len(seen) > 0 AND resume_token IS NULL THEN 'complete'
            WHEN page_no IS NULL THEN 'broken' ELSE coalesce(failure, 'loop') END AS outcome,
       len(seen) AS pages_read, comments_read, resume_token
FROM walk LEFT JOIN outline ON outline.video_id = walk.video_id AND page_no = wanted
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY walk.video_id)
"""

TAG_COMMENT_COUNTRY = f"""
WITH {_HITS_CTE}, {_COMMENTS_CTE}
SELECT product, country, video_rank, video_id, page_no, item_pos, updated_at, text
FROM hits JOIN kept USING (video_id)
"""

RECORD_INDEX = f"""
WITH {_HITS_CTE}, {_COMMENTS_CTE}
SELECT product,
       row_number() OVER (
           PARTITION BY product ORDER BY country_ord, video_rank, page_no, item_pos) - 1 AS seq,
       country, video_rank, video_id, page_no, item_pos
FROM hits JOIN kept USING (video_id)
"""

COUNTRY_SOFT_QUOTA = f"""
WITH {PUBLISHED_CTE}
SELECT product, country, video_rank, video_id, offered,
       coalesce(sum(offered) FILTER (taken) OVER (
           PARTITION BY product, country ORDER BY video_rank
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS held_before,
       taken
FROM offers
"""

QUOTA_FUNNEL = f"""
WITH {PUBLISHED_CTE},
found AS (
    SELECT product, country, count(*) AS tagged, count(*) FILTER (video_rank <= 5) AS ranked,
           count(*) FILTER (video_rank <= 5 AND comment_no <= 20) AS capped
    FROM hits JOIN kept USING (video_id) GROUP BY ALL
),
sent AS (
    SELECT product, country, count(*) AS taken, count(*) FILTER (seq < 100) AS afforded
    FROM published GROUP BY ALL
)
SELECT product, country, coalesce(tagged, 0) AS available,
       coalesce(ranked, 0) AS after_video_limit, coalesce(capped, 0) AS after_video_cap,
       coalesce(taken, 0) AS after_country_quota, coalesce(afforded, 0) AS after_budget
FROM searches JOIN countries USING (country)
LEFT JOIN found USING (product, country) LEFT JOIN sent USING (product, country)
"""

COUNTRY_OVERLAP = f"""
WITH {_HITS_CTE}, {_COMMENTS_CTE},
found AS (SELECT DISTINCT product, country, country_ord, video_id FROM hits)
SELECT product, a.country AS country_a, b.country AS country_b, count(*) AS shared_videos,
       coalesce(sum(size), 0)::BIGINT AS shared_comments
FROM found a JOIN found b USING (product, video_id) LEFT JOIN video_sizes USING (video_id)
WHERE a.country_ord < b.country_ord
GROUP BY ALL
"""

COLLECT_AND_PUBLISH = f"WITH {PUBLISHED_CTE} SELECT * FROM published"

FETCH_PROBLEMS = f"""
WITH {_HITS_CTE}, {_COMMENTS_CTE}
SELECT 'unreadable search' AS problem, product, country
FROM searches WHERE json_type(document, '$.items') IS DISTINCT FROM 'ARRAY'
UNION ALL BY NAME
SELECT CASE WHEN contains(error, 'commentsDisabled') THEN 'comments disabled'
            WHEN error IS NOT NULL THEN 'failed page' ELSE 'unreadable page' END AS problem,
       video_id, page_no
FROM current_pages
WHERE error IS NOT NULL OR json_type(document, '$.items') IS DISTINCT FROM 'ARRAY'
"""

GEO_VIDEO_SEARCH = f"WITH {_MATCHES_CTE} SELECT * FROM matches"

TOP_VIDEOS = f"WITH {_MATCHES_CTE} SELECT * FROM best_matches"

VIDEO_REPUTATION = f"""
WITH {_COMMENTS_CTE}, {scored("kept")}
SELECT video_id, title, {_COMMENT_COUNT_AGGS}
FROM outcomes LEFT JOIN scored USING (video_id)
LEFT JOIN (SELECT DISTINCT video_id, title FROM videos) USING (video_id)
GROUP BY video_id, title
"""

GEO_SEARCH_REPUTATION = f"""
WITH {_MATCHES_CTE}, {_COMMENTS_CTE}, {scored("kept")}
SELECT product, country, count(DISTINCT video_id) AS video_count, {_COMMENT_COUNT_AGGS}
FROM best_matches LEFT JOIN scored USING (video_id)
GROUP BY product, country
"""
