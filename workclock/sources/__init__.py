"""Readers of the input tables, with declared schemas and validation."""
