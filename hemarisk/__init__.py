"""Survival analytics for blood-cancer cohorts on Apache Spark."""

import os

__version__ = "0.3.0"

# Spark handles parallelism. Extra BLAS threads would only compete with its tasks for CPU.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
