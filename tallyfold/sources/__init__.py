"""Readers for the record stream, the input tables and the project configuration."""
