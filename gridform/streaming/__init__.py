"""Structured Streaming versions of the live queries."""
