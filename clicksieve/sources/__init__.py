"""Traffic sources: stored tables, message topics and spool directories."""
