{decoded_ticks},
parts AS (
    SELECT *, CAST(round(price * 100) AS BIGINT) AS cents, CAST(arrival AS DATE) = (SELECT max(CAST(arrival AS DATE)) FROM ticks) AS live
    FROM ticks
),
framed AS (
    SELECT *, sum(cents) OVER w AS s, count(*) OVER w AS n, count(*) FILTER (NOT live) OVER w AS from_history
    FROM parts
    WINDOW w AS (PARTITION BY symbol ORDER BY live, ts, "partition", "offset" ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", symbol, ts, price, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 AS sma, from_history FROM framed WHERE live
