{decoded_ticks},
latest AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn,
        count(*) OVER (PARTITION BY symbol) AS ticks
    FROM ticks
)
SELECT symbol, ts, price, CAST(round(CAST(price AS DECIMAL(18, 2)) * 0.999, 2) AS DOUBLE) AS bid, CAST(round(CAST(price AS DECIMAL(18, 2)) * 1.001, 2) AS DOUBLE) AS ask FROM latest WHERE rn = 1
