WITH r AS (SELECT DISTINCT * FROM tick_returns WHERE ret IS NOT NULL)
SELECT r.symbol, r.ts, r.seq, r.ret,
    b.start_price * product(1 + r.ret) OVER (PARTITION BY r.symbol ORDER BY r.ts, r.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM r JOIN price_book b ON b.symbol = r.symbol
