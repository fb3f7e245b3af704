{decoded_ticks}
SELECT symbol,
    make_timestamp(epoch_us(ts) - epoch_us(ts) % 60000000) AS start,
    make_timestamp(epoch_us(ts) - epoch_us(ts) % 60000000 + 60000000) AS "end",
    sum(price * volume) / sum(volume) AS vwap, sum(volume) AS volume, count(*) AS ticks
FROM ticks WHERE volume IS NOT NULL AND volume > 0
GROUP BY symbol, start, "end"
