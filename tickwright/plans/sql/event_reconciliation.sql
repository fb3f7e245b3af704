{decoded_ticks},
seen AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') AS start,
        max(ts) OVER (ORDER BY arrival, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
    FROM ticks
),
kept AS (
    SELECT *, coalesce(start + INTERVAL 30 SECOND > watermark, true) AS live FROM seen
),
ends AS (
    SELECT symbol, start,
        arg_min(price, (ts, "partition", "offset")) AS f0, arg_max(price, (ts, "partition", "offset")) AS f1,
        arg_min(price, (ts, "partition", "offset")) FILTER (live) AS l0, arg_max(price, (ts, "partition", "offset")) FILTER (live) AS l1
    FROM kept GROUP BY ALL
),
changes AS (
    SELECT *, (f1 - f0) / nullif(f0, 0) AS full_change_pct, (l1 - l0) / nullif(l0, 0) AS live_change_pct FROM ends
),
events AS (
    SELECT *, coalesce(abs(full_change_pct) > 0.02, false) AS is_full, coalesce(abs(live_change_pct) > 0.02, false) AS is_live FROM changes
)
SELECT symbol, start, full_change_pct, live_change_pct,
    CASE WHEN NOT is_live THEN 'missed' WHEN NOT is_full THEN 'false' WHEN f0 = l0 AND f1 = l1 THEN 'same' ELSE 'changed' END AS status
FROM events WHERE is_full OR is_live
