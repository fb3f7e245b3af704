{decoded_ticks},
windows AS (
    SELECT symbol, time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') AS start,
        arg_min(price, (ts, "partition", "offset")) AS first_price, arg_max(price, (ts, "partition", "offset")) AS last_price
    FROM ticks GROUP BY ALL
),
events AS (
    SELECT symbol, start, CASE WHEN last_price > first_price THEN 'buy' ELSE 'sell' END AS side
    FROM windows WHERE first_price <> 0 AND abs((last_price - first_price) / first_price) > 0.02
),
entries AS (
    SELECT e.*, (SELECT arg_min((t.ts, t.price), (t.ts, t."partition", t."offset")) FROM ticks t
        WHERE t.symbol = e.symbol AND t.price > 0 AND t.ts >= e.start + INTERVAL 40 SECOND AND CAST(t.ts AS DATE) = CAST(e.start AS DATE)) AS entry
    FROM events e
),
exits AS (
    SELECT e.*, (SELECT arg_min((t.ts, t.price), (t.ts, t."partition", t."offset")) FROM ticks t
        WHERE t.symbol = e.symbol AND t.price > 0 AND t.ts >= e.entry[1] + INTERVAL 5 MINUTE AND CAST(t.ts AS DATE) = CAST(e.start AS DATE)) AS leave
    FROM entries e
)
SELECT symbol, start, side, entry[1] AS entry_ts, entry[2] AS entry_price, leave[1] AS exit_ts, leave[2] AS exit_price,
    (leave[2] - entry[2]) / entry[2] * CASE side WHEN 'buy' THEN 1 ELSE -1 END AS profit
FROM exits
