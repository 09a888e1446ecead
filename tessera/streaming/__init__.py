"""Structured Streaming jobs over the card feed, trip uploads and trip table."""
