-- Topic records once per (partition, offset), with the tick fields decoded from the JSON payload.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", "timestamp" AS arrival, value FROM tick_feed
),
js AS (
    SELECT *, try(decode(value)) AS txt FROM rec
),
obj AS (
    SELECT *, coalesce(try(json_type(txt)) = 'OBJECT', false) AS is_obj FROM js
),
typed AS (
    SELECT *,
        CASE WHEN is_obj THEN try(json_type(txt, '$.symbol')) END AS t_sym,
        CASE WHEN is_obj THEN try(json_type(txt, '$.price')) END AS t_price,
        CASE WHEN is_obj THEN try(json_type(txt, '$.volume')) END AS t_vol,
        CASE WHEN is_obj THEN try(json_type(txt, '$.timestamp')) END AS t_ts
    FROM obj
),
fields AS (
    SELECT *,
        CASE WHEN t_sym = 'VARCHAR' THEN json_extract_string(txt, '$.symbol') END AS symbol,
        CASE WHEN t_price IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(txt, '$.price') AS DOUBLE) END AS price,
        CASE WHEN t_vol IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(txt, '$.volume') AS INTEGER) END AS volume,
        CASE WHEN t_ts = 'VARCHAR' THEN json_extract_string(txt, '$.timestamp') END AS ts_text,
        value IS NOT NULL AND (
            NOT is_obj
            OR coalesce(t_sym NOT IN ('VARCHAR', 'NULL'), false)
            OR coalesce(t_price NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), false)
            OR coalesce(t_vol NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)
            OR coalesce(t_ts NOT IN ('VARCHAR', 'NULL'), false)
        ) AS corrupt
    FROM typed
),
decoded AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(ts_text AS TIMESTAMP) END AS ts
    FROM fields
),
flagged AS (
    SELECT *, (symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)) AS valid FROM decoded
),
ticks AS (
    SELECT "partition", "offset", arrival, symbol, ts, price, volume, value, txt FROM flagged WHERE valid
)
