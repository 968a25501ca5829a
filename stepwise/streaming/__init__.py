"""Structured Streaming jobs over the tracking log: ingest, live profile, live funnel,
hourly counts and idle alerts.  Every job keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off without losing or repeating input."""
