"""Sources and sinks: raw feeds, lake tables, staging tables and JDBC."""
