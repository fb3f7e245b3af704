{decoded_ticks},
book AS (
    SELECT translate(trim(symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain, min(symbol) AS known
    FROM price_book GROUP BY 1 HAVING count(DISTINCT symbol) = 1
),
texts AS (
    SELECT f.*, b.known,
        CASE WHEN t_price = 'VARCHAR' THEN trim(json_extract_string(txt, '$.price'), ' ') END AS price_text,
        CASE WHEN t_vol = 'VARCHAR' THEN trim(json_extract_string(txt, '$.volume'), ' ') END AS volume_text
    FROM flagged f LEFT JOIN book b
        ON b.plain = translate(trim(f.symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
),
new AS (
    SELECT *,
        CASE WHEN known <> symbol THEN known END AS new_symbol,
        CASE WHEN regexp_full_match(price_text, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price_text AS DOUBLE) END AS new_price,
        CASE WHEN regexp_full_match(volume_text, '[0-9]+') THEN TRY_CAST(volume_text AS INTEGER) END AS new_volume
    FROM texts
),
done AS (
    SELECT "partition", "offset", coalesce(new_symbol, symbol) AS symbol, ts, coalesce(new_price, price) AS price, coalesce(new_volume, volume) AS volume,
        list_filter([CASE WHEN new_symbol IS NOT NULL THEN 'symbol' END, CASE WHEN new_price IS NOT NULL THEN 'price' END,
            CASE WHEN new_volume IS NOT NULL THEN 'volume' END], lambda x: x IS NOT NULL) AS repaired
    FROM new
)
SELECT * FROM done WHERE len(repaired) > 0 AND symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
