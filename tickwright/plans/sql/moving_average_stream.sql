{decoded_ticks},
sums AS (
    SELECT *, CAST(round(price * 100) AS BIGINT) AS cents FROM ticks
),
framed AS (
    SELECT *,
        sum(cents) OVER w AS s,
        count(*) OVER w AS n
    FROM sums
    WINDOW w AS (PARTITION BY symbol ORDER BY ts, "partition", "offset" ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", symbol, ts, price, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 AS sma FROM framed
