"""Structured Streaming jobs that keep survey, rating and word results current."""
