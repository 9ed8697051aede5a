"""Readers and writers: raw tables to typed DataFrames, and results to files."""
