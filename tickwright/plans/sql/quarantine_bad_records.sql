{decoded_ticks}
SELECT "partition", "offset", arrival,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_obj THEN 'not_object'
         WHEN symbol IS NULL THEN 'no_symbol'
         WHEN ts IS NULL THEN 'bad_time'
         ELSE 'bad_price' END AS reason,
    txt AS value
FROM flagged WHERE NOT valid
