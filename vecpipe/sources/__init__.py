"""Readers and validators of the input tables: typed examples and raw CSV lines."""
