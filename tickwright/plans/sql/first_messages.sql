WITH rec AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM tick_feed)
SELECT "partition", "offset", "timestamp", value FROM rec ORDER BY "timestamp", "partition", "offset" LIMIT 1000
