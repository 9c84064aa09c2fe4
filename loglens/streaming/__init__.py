"""Structured Streaming: topic transports and stream consumers."""
