"""Schemas, readers and output tables."""
