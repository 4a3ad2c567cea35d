"""Readers for input tables and writers for stored tables."""
