"""Output sinks: Parquet tables, alert stores and text exports."""
