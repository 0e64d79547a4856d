"""DuckDB SQL equivalents of the review and metric queries."""

from renown.queries.shared_sql import HAS_TEXT

_EVALUATED_ROWS_CTE = """
evaluated_rows AS (
    SELECT row_id, model_name, epoch_no, label, logits[1]::DOUBLE AS neg, logits[2]::DOUBLE AS pos,
           (pos > neg)::INTEGER AS prediction, greatest(neg, pos) AS larger
    FROM model_io
    WHERE label IN (0, 1) AND len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
)"""

PREVIEW_ROWS = """
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY review_id) - 1 AS row_pos, * FROM labelled_reviews
)
SELECT 'head' AS slice_name, * FROM numbered WHERE row_pos < 5
UNION ALL SELECT 'training', * FROM numbered WHERE row_pos < 10000
UNION ALL SELECT 'single', * FROM numbered WHERE row_pos = 77
"""

REMAP_POLARITY = f"""
SELECT review_id, polarity, if(polarity IN (1, 2), polarity - 1, polarity) AS label,
       CASE WHEN polarity IS NULL OR polarity NOT IN (1, 2) THEN 'unknown polarity'
            WHEN text IS NULL OR NOT {HAS_TEXT} THEN 'no text' END AS unusable_reason
FROM (SELECT *, reviews AS text FROM labelled_reviews)
"""

LABEL_BALANCE = """
SELECT if(polarity IN (1, 2), polarity - 1, polarity) AS label, count(*) AS review_count
FROM labelled_reviews WHERE polarity IS NOT NULL GROUP BY ALL
"""

ATTENTION_MASK = """
SELECT row_id,
       list_transform(input_ids, lambda id: (coalesce(id, 0) <> 0)::FLOAT) AS attention_mask,
       len(list_filter(input_ids, lambda id: id <> 0))::INTEGER AS real_tokens
FROM model_io
"""

LOGITS_ARGMAX = """
SELECT row_id,
       CASE WHEN len(list_filter(logits, lambda logit: logit IS NULL OR isnan(logit))) = 0
            THEN list_position(logits, list_max(logits)) - 1 END AS prediction,
       CASE WHEN prediction = 1 THEN 'positive' WHEN prediction <> 1 THEN 'negative' END
           AS class_name
FROM model_io
"""

MODEL_METRICS = f"""
WITH {_EVALUATED_ROWS_CTE}
SELECT model_name, epoch_no, count(prediction) AS evaluated, count(*) - evaluated AS skipped,
       count(*) FILTER (prediction = label) AS correct, correct / nullif(evaluated, 0) AS accuracy,
       avg(larger + ln(exp(neg - larger) + exp(pos - larger)) - if(label = 1, pos, neg))
           AS mean_loss
FROM model_io LEFT JOIN evaluated_rows USING (row_id, model_name, epoch_no, label)
GROUP BY model_name, epoch_no
"""

CLASS_REPORT = f"""
WITH {_EVALUATED_ROWS_CTE},
counts AS (
    SELECT model_name, class AS label, count(*) FILTER (label = class) AS support,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class AND prediction = class) AS hits
    FROM (SELECT model_name, max(epoch_no) AS epoch_no, unnest([0, 1]) AS class
          FROM model_io GROUP BY model_name)
    LEFT JOIN evaluated_rows USING (model_name, epoch_no)
    GROUP BY model_name, class
)
SELECT *, hits / greatest(predicted, 1) AS precision_value,
       hits / greatest(support, 1) AS recall_value,
       2 * hits / greatest(support + predicted, 1) AS f1
FROM counts
"""
