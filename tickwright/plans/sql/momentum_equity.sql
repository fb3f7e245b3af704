{decoded_ticks},
windows AS (
    SELECT symbol, time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') AS start,
        arg_min(price, (ts, "partition", "offset")) AS a, arg_max(price, (ts, "partition", "offset")) AS b
    FROM ticks GROUP BY ALL
),
events AS (SELECT symbol, start, sign(b - a) AS side, start + INTERVAL 40 SECOND AS due FROM windows WHERE a <> 0 AND abs((b - a) / a) > 0.02),
priced AS (
    SELECT symbol, ts, arg_min(price, ("partition", "offset")) AS price, arg_max(price, ("partition", "offset")) AS last_price
    FROM ticks WHERE price > 0 GROUP BY ALL
),
entries AS (
    SELECT row_number() OVER () AS trade, e.symbol, e.side, CAST(e.start AS DATE) AS day, p.ts AS entry_ts, p.price AS entry_price, p.ts + INTERVAL 5 MINUTE AS leave
    FROM events e ASOF JOIN priced p ON e.symbol = p.symbol AND e.due <= p.ts WHERE CAST(p.ts AS DATE) = CAST(e.start AS DATE)
),
trades AS (
    SELECT e.*, CASE WHEN CAST(p.ts AS DATE) = e.day THEN p.ts END AS exit_ts, p.price AS exit_price
    FROM entries e ASOF LEFT JOIN priced p ON e.symbol = p.symbol AND e.leave <= p.ts
),
minutes AS (SELECT DISTINCT date_trunc('minute', ts) AS minute FROM priced),
-- Every trade at every minute after its entry, valued at the last price before the minute's end and the date's end.
held AS (
    SELECT m.minute, t.*, least(m.minute + INTERVAL 1 MINUTE, CAST(t.day + 1 AS TIMESTAMP)) AS until
    FROM minutes m JOIN trades t ON t.entry_ts < m.minute + INTERVAL 1 MINUTE
),
valued AS (
    SELECT h.minute, h.exit_ts IS NULL OR h.exit_ts >= h.minute + INTERVAL 1 MINUTE AS is_open,
        h.side * (CASE WHEN h.exit_ts < h.minute + INTERVAL 1 MINUTE THEN h.exit_price ELSE p.last_price END - h.entry_price) / h.entry_price AS worth
    FROM held h ASOF JOIN priced p ON h.symbol = p.symbol AND h.until > p.ts
),
levels AS (
    SELECT m.minute, coalesce(sum(v.worth), 0) AS equity, count(*) FILTER (WHERE v.is_open) AS open_trades
    FROM minutes m LEFT JOIN valued v ON v.minute = m.minute GROUP BY ALL
)
SELECT minute, equity, open_trades, greatest(0, max(equity) OVER (ORDER BY minute)) AS peak FROM levels
