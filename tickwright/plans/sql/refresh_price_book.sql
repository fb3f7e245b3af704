{decoded_ticks},
last_pos AS (
    SELECT symbol, ts, price FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
        FROM ticks WHERE price > 0
    ) WHERE rn = 1
)
SELECT coalesce(l.symbol, b.symbol) AS symbol, coalesce(l.price, b.start_price) AS start_price,
    coalesce(l.ts, b.updated_at) AS updated_at
FROM price_book b FULL OUTER JOIN last_pos l ON l.symbol = b.symbol
