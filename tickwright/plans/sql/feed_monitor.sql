{decoded_ticks}
, counts AS (SELECT count(*) AS messages,
    count(DISTINCT ts_text) + max(CASE WHEN ts_text IS NULL THEN 1 ELSE 0 END) AS unique_messages,
    count(*) - (count(DISTINCT ts_text) + max(CASE WHEN ts_text IS NULL THEN 1 ELSE 0 END)) AS duplicates
FROM flagged)
SELECT messages, unique_messages, duplicates,
    (SELECT ts_text FROM flagged WHERE ts_text IS NOT NULL AND ts_text <> '' ORDER BY arrival, "partition", "offset" LIMIT 1) AS first_timestamp,
    (SELECT ts_text FROM flagged ORDER BY arrival DESC, "partition" DESC, "offset" DESC LIMIT 1) AS latest_timestamp,
    (SELECT txt FROM flagged ORDER BY arrival DESC, "partition" DESC, "offset" DESC LIMIT 1) AS latest_value,
    (SELECT CASE WHEN max(arrival) = min(arrival) THEN 0
                 ELSE count(*) / ((epoch_us(max(arrival)) - epoch_us(min(arrival))) / 1e6) END FROM flagged) AS rate
FROM counts
