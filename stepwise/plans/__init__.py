"""Runnable jobs: read the stored tables, apply the operators, store results."""
