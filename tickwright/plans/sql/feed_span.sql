{decoded_ticks}
SELECT
    (SELECT ts_text FROM flagged WHERE ts_text IS NOT NULL AND ts_text <> '' ORDER BY arrival, "partition", "offset" LIMIT 1) AS first_timestamp,
    (SELECT ts_text FROM flagged ORDER BY arrival DESC, "partition" DESC, "offset" DESC LIMIT 1) AS latest_timestamp,
    (SELECT txt FROM flagged ORDER BY arrival DESC, "partition" DESC, "offset" DESC LIMIT 1) AS latest_value,
    (SELECT min(arrival) FROM flagged) AS first_arrival,
    (SELECT max(arrival) FROM flagged) AS last_arrival
