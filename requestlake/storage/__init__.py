"""Paths, scratch storage and atomic publishing of Parquet tables."""
