"""Structured Streaming queries that keep stored tables and outgoing feeds up to date."""
