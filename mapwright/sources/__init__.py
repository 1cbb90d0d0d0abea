"""Readers and writers for input tables, source files and output tables."""
