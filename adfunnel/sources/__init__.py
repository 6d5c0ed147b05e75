"""Sources and sinks: files, the raw store, database connections and topics."""
