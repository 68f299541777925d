"""Restartable streaming refreshes built on Structured Streaming."""
