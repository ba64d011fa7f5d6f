"""Column expressions for time arithmetic, the wire format, ratios, distinct counts and IP addresses."""
