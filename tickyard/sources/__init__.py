"""Sources and sinks: landed tables, topics, JDBC and idempotent file stores."""
