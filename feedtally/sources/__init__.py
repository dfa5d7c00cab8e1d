"""Sources for the broker topic, its JSON messages, and the Parquet tables in a data directory."""
