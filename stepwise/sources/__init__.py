"""Declared schemas, readers and loaders of the tracking tables."""
