"""Incremental jobs on Structured Streaming: tap counts and file deliveries."""
