{decoded_ticks}
SELECT "partition", "offset", symbol, ts, price, CAST(round(CAST(price AS DECIMAL(18, 2)) * 0.999, 2) AS DOUBLE) AS bid, CAST(round(CAST(price AS DECIMAL(18, 2)) * 1.001, 2) AS DOUBLE) AS ask FROM ticks
