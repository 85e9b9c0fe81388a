"""Readers and writers for input tables, CSV exports, the games feed and stored results."""
