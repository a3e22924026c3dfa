"""Readers for stored tables and for delivered delimited and JSON text."""
