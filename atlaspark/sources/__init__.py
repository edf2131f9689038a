"""Readers for landed tables and writers for published ones."""
