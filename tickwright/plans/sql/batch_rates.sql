WITH batches AS (
    SELECT DISTINCT run_id, processor, batch_id, messages, seconds FROM batch_metrics
)
SELECT run_id, processor, batch_id, messages, seconds,
        CASE WHEN messages = 0 THEN 0 ELSE seconds / messages END AS latency,
        CASE WHEN seconds = 0 THEN 0 ELSE messages / seconds END AS throughput
FROM batches
