"""Click-fraud detection on Spark: analyze ad traffic by IP address and time window, and store alerts with a TTL."""

__version__ = "0.1.0"
