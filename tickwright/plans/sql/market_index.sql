{decoded_ticks},
members AS (
    SELECT symbol, start_price FROM price_book WHERE start_price > 0 AND NOT isnan(start_price)
),
priced AS (
    SELECT t.*, price / start_price AS ratio FROM ticks t JOIN members USING (symbol) WHERE price > 0
),
minutes AS (
    SELECT date_trunc('minute', ts) AS minute, count(DISTINCT symbol) AS traded FROM priced GROUP BY ALL
),
held AS (
    SELECT m.minute, m.traded, b.symbol,
        coalesce((SELECT arg_max(p.ratio, (p.ts, p."partition", p."offset")) FROM priced p
                  WHERE p.symbol = b.symbol AND p.ts < m.minute + INTERVAL 1 MINUTE), 1) AS ratio
    FROM minutes m CROSS JOIN members b
)
SELECT minute, 100 * avg(ratio) AS index_level, traded FROM held GROUP BY minute, traded
