{decoded_ticks}
SELECT ts_text, "partition", "offset", value FROM (
    SELECT *, row_number() OVER (PARTITION BY ts_text ORDER BY arrival, "partition", "offset") AS rn FROM flagged
) WHERE rn = 1
