{decoded_ticks}
SELECT "partition", count(*) AS messages,
    count(DISTINCT ts_text) + max(CASE WHEN ts_text IS NULL THEN 1 ELSE 0 END) AS unique_messages,
    count(*) - count(DISTINCT ts_text) - max(CASE WHEN ts_text IS NULL THEN 1 ELSE 0 END) AS duplicates,
    min("offset") AS min_offset, max("offset") AS max_offset,
    min(arrival) AS first_arrival, max(arrival) AS last_arrival,
    CASE WHEN max(arrival) = min(arrival) THEN 0
         ELSE count(*) / ((epoch_us(max(arrival)) - epoch_us(min(arrival))) / 1e6) END AS rate
FROM flagged GROUP BY "partition"
