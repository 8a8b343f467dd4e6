"""Job discovery and lookup of each job's SQL query."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from caseload.plans.directory import loading, publishing
from caseload.plans.profiles import (
    clusters,
    components,
    features as profile_features,
    similarity,
    studies,
)
from caseload.plans.registry import (
    activity,
    charts,
    cleaning,
    features,
    layout,
    profiling,
    storage,
    typology,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(loading, publishing),
    *(storage, profiling, activity, cleaning, layout, features, charts, typology),
    *(profile_features, components, similarity, clusters, studies),
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def load_job_sql(job: Job) -> str | None:
    """Load a job's equivalent DuckDB query from the ``sql`` directory next to its module, or return None if absent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
