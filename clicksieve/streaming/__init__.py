"""Structured Streaming jobs. Each takes a source, a checkpoint directory and its outputs."""
