"""Structured Streaming jobs over the order landing log and the order lines."""
