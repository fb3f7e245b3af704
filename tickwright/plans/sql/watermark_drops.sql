{decoded_ticks},
prev AS (
    SELECT *, max(ts) OVER (ORDER BY arrival, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM ticks
),
lag AS (
    SELECT *, (epoch_us(prev_max) - epoch_us(ts)) / 1e6 AS lag_seconds,
        coalesce(epoch_us(ts) - epoch_us(ts) % 30000000 + 30000000 <= epoch_us(prev_max) - 10000000, false) AS late
    FROM prev
)
SELECT symbol, count(*) AS ticks, count(*) FILTER (WHERE late) AS dropped,
    max(lag_seconds) FILTER (WHERE late) AS max_lag_seconds
FROM lag GROUP BY symbol
