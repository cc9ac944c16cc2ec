"""Shared test helpers: synthetic cohorts, brute-force reference implementations and comparisons."""
