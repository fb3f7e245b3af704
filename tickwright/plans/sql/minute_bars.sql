{decoded_ticks}
SELECT symbol,
    make_timestamp(epoch_us(ts) - epoch_us(ts) % 60000000) AS start,
    make_timestamp(epoch_us(ts) - epoch_us(ts) % 60000000 + 60000000) AS "end",
    first(price ORDER BY ts, "partition", "offset") AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, "partition", "offset") AS close, avg(price) AS mean_price,
    count(*) AS ticks, sum(volume) AS volume
FROM ticks GROUP BY symbol, start, "end"
