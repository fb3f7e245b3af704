{decoded_ticks},
days AS (
    SELECT symbol, CAST(ts AS DATE) AS day,
        first(price ORDER BY ts, "partition", "offset") AS open_price,
        last(price ORDER BY ts, "partition", "offset") AS close_price
    FROM ticks GROUP BY ALL
),
ranked AS (
    SELECT *, (close_price - open_price) / open_price AS price_change_pct,
        row_number() OVER (PARTITION BY day ORDER BY abs((close_price - open_price) / open_price) DESC, symbol) AS rank
    FROM days WHERE open_price <> 0
)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, open_price, close_price, price_change_pct FROM ranked WHERE rank <= 10
