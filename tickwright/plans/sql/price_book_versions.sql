{decoded_ticks},
refreshes AS (
    SELECT symbol, CAST(ts AS DATE) AS day, arg_max(price, (ts, "partition", "offset")) AS start_price, max(ts) AS updated_at
    FROM ticks WHERE price > 0 GROUP BY ALL
),
log AS (
    SELECT 0 AS version, symbol, start_price, updated_at FROM price_book
    UNION ALL
    SELECT dense_rank() OVER (ORDER BY day), symbol, start_price, updated_at FROM refreshes
)
SELECT v.version, log.symbol, arg_max(log.start_price, log.version) AS start_price, arg_max(log.updated_at, log.version) AS updated_at
FROM (SELECT DISTINCT version FROM log) v JOIN log ON log.version <= v.version
GROUP BY v.version, log.symbol
