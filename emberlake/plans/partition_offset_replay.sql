SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM order_log WHERE "partition" = 0 AND "offset" >= 100
