{decoded_ticks},
w30 AS (
    SELECT symbol,
        make_timestamp(epoch_us(ts) - epoch_us(ts) % 30000000) AS start,
        make_timestamp(epoch_us(ts) - epoch_us(ts) % 30000000 + 30000000) AS "end",
        first(price ORDER BY ts, "partition", "offset") AS start_price,
        last(price ORDER BY ts, "partition", "offset") AS end_price,
        count(*) AS ticks
    FROM ticks GROUP BY ALL
),
w10 AS (
    SELECT symbol, epoch_us(ts) - epoch_us(ts) % 10000000 AS s FROM ticks GROUP BY ALL
),
counts AS (
    SELECT 'loop_sma' AS strategy, (SELECT count(*) FROM ticks) AS output_rows
    UNION ALL
    SELECT 'stream_momentum', (SELECT count(*) FROM w30 WHERE start_price <> 0
        AND abs((end_price - start_price) / start_price) > 0.02)
    UNION ALL
    SELECT 'stream_window_avg', (SELECT count(*) FROM w10)
)
SELECT strategy, (SELECT count(*) FROM ticks) AS input_rows, output_rows FROM counts
