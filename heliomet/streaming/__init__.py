"""Structured Streaming jobs over live deliveries."""
