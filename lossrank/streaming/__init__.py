"""Structured Streaming jobs over the servicing feed and new listings."""
