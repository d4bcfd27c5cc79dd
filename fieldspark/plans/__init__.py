"""Pipelines composed from the operators, and the runnable jobs."""
