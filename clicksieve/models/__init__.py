"""Models that learn traffic patterns not captured by the static rules."""
