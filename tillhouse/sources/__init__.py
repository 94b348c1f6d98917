"""Readers and writers for input tables, landed files, lake tables and staging."""
