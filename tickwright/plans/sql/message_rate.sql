WITH rec AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM tick_feed),
span AS (SELECT count(*) AS messages, (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS seconds FROM rec)
SELECT messages, seconds, CASE WHEN seconds = 0 THEN 0 ELSE messages / seconds END AS rate FROM span
