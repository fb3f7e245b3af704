SELECT DISTINCT topic, "partition", "offset", "timestamp", "timestampType", "key", value FROM tick_feed
