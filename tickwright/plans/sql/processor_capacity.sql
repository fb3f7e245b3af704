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
line AS (
    SELECT processor, count(*) AS batches,
        CASE WHEN min(messages) < max(messages) THEN regr_intercept(seconds, messages) END AS fixed_seconds,
        CASE WHEN min(messages) < max(messages) THEN regr_slope(seconds, messages) END AS seconds_per_message
    FROM batches WHERE messages > 0 AND seconds > 0 AND isfinite(seconds) GROUP BY processor
)
SELECT *, CASE WHEN seconds_per_message > 0 THEN greatest(1 - fixed_seconds, 0) / seconds_per_message END AS capacity FROM line
