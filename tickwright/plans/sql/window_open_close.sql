{decoded_ticks},
w AS (
    SELECT symbol,
        make_timestamp(epoch_us(ts) - epoch_us(ts) % 30000000) AS start,
        make_timestamp(epoch_us(ts) - epoch_us(ts) % 30000000 + 30000000) AS "end",
        first(price ORDER BY ts, "partition", "offset") AS start_price,
        last(price ORDER BY ts, "partition", "offset") AS end_price,
        count(*) AS ticks
    FROM ticks GROUP BY ALL
)
SELECT symbol, start, "end", start_price, end_price, ticks FROM w
