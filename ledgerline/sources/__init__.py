"""Sources and sinks: topic snapshots and streams, record files, stored tables, JDBC."""
