"""Data sources and sinks: feed files, brokers, Parquet and JDBC tables, and scratch space."""
