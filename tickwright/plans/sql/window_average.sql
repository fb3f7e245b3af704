{decoded_ticks},
w AS (
    SELECT symbol,
        make_timestamp(epoch_us(ts) - epoch_us(ts) % 10000000) AS start,
        make_timestamp(epoch_us(ts) - epoch_us(ts) % 10000000 + 10000000) AS "end",
        max(ts) AS ts,
        last(price ORDER BY ts, "partition", "offset") AS price,
        avg(price) AS sma
    FROM ticks GROUP BY symbol, start, "end"
)
SELECT symbol, start, "end", ts, price, sma FROM w
