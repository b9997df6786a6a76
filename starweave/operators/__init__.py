"""Reusable DataFrame operators: cleaning, lookups, profiling, checks, sketches."""
