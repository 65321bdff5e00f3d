"""Readers and writers for the input tables and the stored result tables."""
