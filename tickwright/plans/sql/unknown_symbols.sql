{decoded_ticks}
SELECT symbol, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts
FROM ticks WHERE symbol NOT IN (SELECT symbol FROM price_book) GROUP BY symbol
