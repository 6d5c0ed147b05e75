-- Subscribing from the latest offset to a topic that no longer grows yields nothing.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM tracking_messages WHERE false
