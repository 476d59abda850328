"""Readers for input tables and raw CSV feeds, and writers for publishing results."""
