{decoded_ticks},
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrival, "partition", "offset") AS rn FROM ticks
)
SELECT symbol, ts, price, volume,
    CASE WHEN json_type(txt, '$.bid') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(txt, '$.bid') AS DOUBLE) END AS bid,
    CASE WHEN json_type(txt, '$.ask') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(txt, '$.ask') AS DOUBLE) END AS ask,
    "partition", "offset", arrival
FROM firsts WHERE rn = 1
