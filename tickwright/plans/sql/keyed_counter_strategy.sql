{decoded_ticks}
SELECT "partition", "offset", symbol, ts,
    row_number() OVER (PARTITION BY symbol ORDER BY ts, "partition", "offset") AS n
FROM ticks
