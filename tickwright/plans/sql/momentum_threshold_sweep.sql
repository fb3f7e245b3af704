{decoded_ticks},
lens AS (SELECT CAST(unnest([30, 60, 300, 3600]) AS BIGINT) AS window_seconds),
grid AS (SELECT window_seconds, CAST(t AS DOUBLE) AS threshold FROM lens, (SELECT unnest([0.005, 0.01, 0.02, 0.05]) AS t)),
w AS (
    SELECT symbol, window_seconds, epoch_us(ts) - epoch_us(ts) % (window_seconds * 1000000) AS s,
        first(price ORDER BY ts, "partition", "offset") AS start_price,
        last(price ORDER BY ts, "partition", "offset") AS end_price
    FROM ticks, lens GROUP BY ALL
),
ch AS (SELECT *, CASE WHEN start_price = 0 THEN NULL ELSE (end_price - start_price) / start_price END AS c FROM w)
SELECT g.window_seconds, g.threshold,
    count(ch.symbol) FILTER (WHERE abs(ch.c) > g.threshold) AS events,
    count(DISTINCT ch.symbol) FILTER (WHERE abs(ch.c) > g.threshold) AS symbols
FROM grid g LEFT JOIN ch ON ch.window_seconds = g.window_seconds
GROUP BY g.window_seconds, g.threshold
