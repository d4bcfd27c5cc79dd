"""Reusable DataFrame operators; each takes and returns DataFrames so they
compose with ``DataFrame.transform``."""
