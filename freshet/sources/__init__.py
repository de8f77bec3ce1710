"""Readers for input tables, in Parquet or raw download formats, and writers for job outputs."""
