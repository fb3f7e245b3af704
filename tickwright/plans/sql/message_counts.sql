{decoded_ticks}
SELECT count(*) AS messages,
    count(DISTINCT ts_text) + max(CASE WHEN ts_text IS NULL THEN 1 ELSE 0 END) AS unique_messages,
    count(*) - (count(DISTINCT ts_text) + max(CASE WHEN ts_text IS NULL THEN 1 ELSE 0 END)) AS duplicates
FROM flagged
