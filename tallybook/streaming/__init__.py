"""Structured Streaming entry points that incrementally update the tables of a `Store`."""
