"""Sources and sinks: declared schemas, reading raw tables, staging views, table sinks."""
