"""Structured Streaming queries that keep tables and models current as events arrive."""
