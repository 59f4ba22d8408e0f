"""Data sources and sinks: brokers, tables and data directories."""
