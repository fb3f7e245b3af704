WITH batches AS (
    SELECT DISTINCT run_id, processor, batch_id, messages, seconds FROM batch_metrics
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, processor ORDER BY batch_id) AS rn FROM batches
),
first10 AS (
    SELECT *, min(CASE WHEN messages = 0 THEN batch_id END) OVER (PARTITION BY run_id, processor) AS first_empty
    FROM ranked WHERE rn <= 10
),
taken AS (
    SELECT run_id, processor, batch_id, messages, seconds FROM first10 WHERE first_empty IS NULL OR batch_id <= first_empty
)
SELECT run_id, processor, batch_id, messages, seconds FROM taken
