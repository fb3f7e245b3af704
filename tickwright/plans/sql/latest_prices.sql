{decoded_ticks},
latest AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn,
        count(*) OVER (PARTITION BY symbol) AS ticks
    FROM ticks
)
SELECT symbol, ts, price, volume, ticks FROM latest WHERE rn = 1
