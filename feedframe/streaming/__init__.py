"""Structured Streaming ingests of delivered files and price rows."""
