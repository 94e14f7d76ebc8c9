"""Readers and writers for Parquet and CSV folders, databases, versioned tables and scratch space."""
