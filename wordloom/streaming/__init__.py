"""Structured Streaming and incremental jobs over line deliveries."""
