"""Unoptimized reference implementations of the text jobs in plain DuckDB SQL."""

from pathlib import Path

from hemarisk.plans import sql


def build_query(job: str) -> str:
    """Return the job's SQL as a single self-contained query over the input tables."""
    return sql.load_query(job, [Path(__file__).parent])
