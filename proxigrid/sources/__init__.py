"""Readers for the tables, streams and the trip archive."""
