{decoded_ticks}
SELECT "partition", "offset", ts_text,
    row_number() OVER (PARTITION BY ts_text ORDER BY arrival, "partition", "offset") > 1 AS duplicate
FROM flagged
