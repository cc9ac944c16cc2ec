"""Registry of all jobs by name, in pipeline order."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from hemarisk.plans import (
    baselines,
    cohort,
    cox,
    evaluation,
    experiments,
    features,
    ingest,
    preprocessing,
    refitting,
    survival,
    training,
    trees,
    vocabulary,
)
from hemarisk.streaming import arrivals, mutations, scoring

MODULES = (
    ingest,
    cohort,
    vocabulary,
    features,
    preprocessing,
    survival,
    evaluation,
    baselines,
    cox,
    trees,
    training,
    refitting,
    experiments,
    arrivals,
    mutations,
    scoring,
)


def _iter_jobs(module: ModuleType) -> Iterator[Callable]:
    """Yield public functions defined in `module` whose first parameters are `spark, data_dir`."""
    for name, member in vars(module).items():
        is_module_function = (
            inspect.isfunction(member) and member.__module__ == module.__name__
        )
        if is_module_function and not name.startswith("_"):
            if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]:
                yield member


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    return {job.__name__: job for module in modules for job in _iter_jobs(module)}


JOBS = discover_jobs(*MODULES)
