{decoded_ticks},
w AS (
    SELECT symbol,
        make_timestamp(epoch_us(ts) - epoch_us(ts) % 30000000) AS start,
        make_timestamp(epoch_us(ts) - epoch_us(ts) % 30000000 + 30000000) AS "end",
        first(price ORDER BY ts, "partition", "offset") AS start_price,
        last(price ORDER BY ts, "partition", "offset") AS end_price,
        count(*) AS ticks
    FROM ticks GROUP BY ALL
)
, ev AS (SELECT symbol, start, "end", start_price, end_price, CASE WHEN start_price = 0 THEN NULL ELSE (end_price - start_price) / start_price END AS price_change_pct
FROM w WHERE start_price <> 0 AND abs(CASE WHEN start_price = 0 THEN NULL ELSE (end_price - start_price) / start_price END) > 0.02)
SELECT symbol, CAST(start AS DATE) AS day, count(*) AS events,
    count(*) FILTER (WHERE price_change_pct > 0) AS rises,
    count(*) FILTER (WHERE price_change_pct < 0) AS falls
FROM ev GROUP BY ALL
