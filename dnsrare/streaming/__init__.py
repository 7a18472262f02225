"""Structured Streaming forms of flattening, counting and scoring."""
