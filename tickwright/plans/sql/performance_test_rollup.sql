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
SELECT run_id, processor, count(*) AS batches, sum(messages) AS messages, sum(seconds) AS seconds,
    CASE WHEN sum(messages) = 0 THEN 0 ELSE sum(seconds) / sum(messages) END AS latency,
    CASE WHEN sum(seconds) = 0 THEN 0 ELSE sum(messages) / sum(seconds) END AS throughput,
    coalesce(list(messages ORDER BY batch_id) FILTER (WHERE messages > 0), []) AS batch_sizes,
    coalesce(list(seconds ORDER BY batch_id) FILTER (WHERE messages > 0), []) AS batch_seconds
FROM taken GROUP BY run_id, processor
