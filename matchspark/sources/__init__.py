"""Sources and sinks: declared schemas, Parquet and CSV I/O, persisted tables and the shared work directory."""
