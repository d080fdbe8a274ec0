"""Sources and sinks: datasets, topics, tables and vector collections."""
