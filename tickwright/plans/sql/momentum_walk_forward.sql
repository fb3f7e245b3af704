{decoded_ticks},
lens AS (SELECT CAST(unnest([30, 60, 300, 3600]) AS BIGINT) AS window_seconds),
grid AS (SELECT window_seconds, CAST(t AS DOUBLE) AS threshold FROM lens, (SELECT unnest([0.005, 0.01, 0.02, 0.05]) AS t)),
windows AS (
    SELECT symbol, window_seconds, epoch_us(ts) - epoch_us(ts) % (window_seconds * 1000000) AS s,
        arg_min(price, (ts, "partition", "offset")) AS a, arg_max(price, (ts, "partition", "offset")) AS b
    FROM ticks, lens GROUP BY ALL
),
events AS (
    SELECT symbol, window_seconds, (b - a) / a AS move, CAST(make_timestamp(s) AS DATE) AS day, make_timestamp(s + (window_seconds + 10) * 1000000) AS due
    FROM windows WHERE a <> 0 AND abs((b - a) / a) > 0.005
),
priced AS (
    SELECT symbol, ts, arg_min(price, ("partition", "offset")) AS price FROM ticks WHERE price > 0 GROUP BY ALL
),
entries AS (SELECT e.*, p.ts AS entry_ts, p.price AS entry_price FROM events e ASOF JOIN priced p ON e.symbol = p.symbol AND e.due <= p.ts),
trades AS (
    SELECT e.day, e.window_seconds, abs(e.move) AS size, sign(e.move) * (p.price - e.entry_price) / e.entry_price AS profit
    FROM (SELECT *, entry_ts + INTERVAL 5 MINUTE AS leave FROM entries) e ASOF JOIN priced p ON e.symbol = p.symbol AND e.leave <= p.ts
    WHERE CAST(p.ts AS DATE) = e.day
),
days AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM priced),
daily AS (
    SELECT d.day, g.window_seconds, g.threshold, count(t.profit) AS trades, coalesce(sum(t.profit), 0) AS profit
    FROM days d CROSS JOIN grid g
    LEFT JOIN trades t ON t.day = d.day AND t.window_seconds = g.window_seconds AND t.size > g.threshold
    GROUP BY ALL
),
totals AS (
    SELECT *, sum(profit) OVER (PARTITION BY window_seconds, threshold ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS total FROM daily
),
best AS (SELECT *, max(total) OVER (PARTITION BY day) AS most FROM totals),
chosen AS (
    SELECT * FROM best WHERE total > most - 1e-9 QUALIFY row_number() OVER (PARTITION BY day ORDER BY window_seconds, threshold) = 1
)
SELECT d.day, c.window_seconds, c.threshold, c.trades, c.profit FROM days d LEFT JOIN chosen c ON c.day = d.day
