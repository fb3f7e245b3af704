{decoded_ticks},
history AS (
    SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY value ORDER BY arrival, "partition", "offset") = 1
),
windows AS (
    SELECT symbol, time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') AS start,
        arg_min(price, (ts, "partition", "offset")) AS start_price, arg_max(price, (ts, "partition", "offset")) AS end_price
    FROM history GROUP BY ALL
)
SELECT symbol, start, start + INTERVAL 30 SECOND AS "end", start_price, end_price, (end_price - start_price) / start_price AS price_change_pct
FROM windows WHERE start_price <> 0 AND abs((end_price - start_price) / start_price) > 0.02
