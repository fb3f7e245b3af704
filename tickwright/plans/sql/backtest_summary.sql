WITH reports AS (
    SELECT DISTINCT ON (run_id, processor, json_extract_string(progress, '$.runId'), CAST(json_extract(progress, '$.batchId') AS BIGINT))
        run_id, processor, progress
    FROM progress_log WHERE progress IS NOT NULL
),
progress AS (
    SELECT run_id, processor,
        json_extract_string(progress, '$.id') AS query_id,
        json_extract_string(progress, '$.runId') AS query_run_id,
        CAST(json_extract(progress, '$.batchId') AS BIGINT) AS batch_id,
        TRY_CAST(json_extract_string(progress, '$.timestamp') AS TIMESTAMP) AS reported_at,
        CAST(json_extract(progress, '$.numInputRows') AS BIGINT) AS messages,
        CAST(json_extract(progress, '$.durationMs.triggerExecution') AS BIGINT) / 1000.0 AS seconds,
        coalesce(list_sum(CAST(json_extract(progress, '$.stateOperators[*].numRowsDroppedByWatermark') AS BIGINT[])), 0) AS dropped_late,
        list_max(CAST(json_extract(progress, '$.stateOperators[*].numRowsTotal') AS BIGINT[])) AS max_state_rows,
        list_max(CAST(json_extract(progress, '$.stateOperators[*].memoryUsedBytes') AS BIGINT[])) AS max_memory_bytes,
        TRY_CAST(json_extract_string(progress, '$.eventTime.max') AS TIMESTAMP) AS max_event_time,
        TRY_CAST(json_extract_string(progress, '$.eventTime.watermark') AS TIMESTAMP) AS watermark
    FROM reports
),
batches AS (
    SELECT run_id, processor, messages, seconds FROM (SELECT DISTINCT run_id, processor, batch_id, messages, seconds FROM batch_metrics)
    UNION ALL
    SELECT run_id, processor, messages, seconds FROM progress
),
rated AS (
    SELECT run_id, processor, messages, CASE WHEN messages = 0 THEN 0 ELSE seconds / messages END AS latency,
        CASE WHEN seconds = 0 THEN 0 ELSE messages / seconds END AS throughput FROM batches
),
agg AS (
    SELECT run_id, processor, count(*) AS batches, sum(messages) AS total_messages,
        1000 * avg(latency) AS avg_latency_ms, avg(throughput) AS avg_throughput
    FROM rated GROUP BY run_id, processor
),
summary AS (
    SELECT r.run_id, r.processor, coalesce(a.batches, 0) AS batches, coalesce(a.total_messages, 0) AS total_messages,
        a.avg_latency_ms, a.avg_throughput,
        CASE WHEN r.produced = 0 THEN NULL ELSE 100.0 * coalesce(a.total_messages, 0) / r.produced END AS capture_rate,
        (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6 AS duration_seconds,
        r.start_time
    FROM backtest_runs r LEFT JOIN agg a ON a.run_id = r.run_id AND a.processor = r.processor
)
SELECT run_id, processor, batches, total_messages, avg_latency_ms, avg_throughput, capture_rate, duration_seconds FROM summary
