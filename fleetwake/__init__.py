"""Fleet telemetry analytics on Spark: derives trips, stops, charging and costs from data logger trace files."""

__version__ = "0.1.0"
