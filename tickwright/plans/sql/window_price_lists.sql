{decoded_ticks}
SELECT symbol,
    make_timestamp(epoch_us(ts) - epoch_us(ts) % 30000000) AS start,
    make_timestamp(epoch_us(ts) - epoch_us(ts) % 30000000 + 30000000) AS "end",
    list(price ORDER BY ts, "partition", "offset") AS prices
FROM ticks GROUP BY symbol, start, "end"
