"""Device telemetry on Spark: publish, ingest, store, audit and analyse temperature readings."""

__version__ = "0.1.0"
