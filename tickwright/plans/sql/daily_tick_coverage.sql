{decoded_ticks}
SELECT symbol, CAST(ts AS DATE) AS day, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT value) AS distinct_payloads
FROM ticks GROUP BY ALL
