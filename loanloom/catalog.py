"""Job registry, with reference DuckDB queries for the jobs that can be expressed in SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "warehouse",
    "sources",
    "quality",
    "accounts",
    "audit",
    "lending",
    "ledger",
    "risk",
    "reports",
    "telemetry",
)


def jobs() -> dict[str, Job]:
    """Return the public functions of each `jobs` module by name; all take (spark, data_dir)."""
    registry = {}
    for package in PACKAGES:
        module = import_module(f"loanloom.{package}.jobs")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                registry[name] = member
    return registry


def load_expected_sql(job: Job) -> str | None:
    """Load the job's reference query, or return None if it has none.

    The query reproduces the job's result with default options from the raw tables. It is stored as
    `sql/<job>.sql` in the job's package and may use the shared views in
    `sources/sql/current_rows.sql`. A SQL comment lists any omitted columns, such as surrogate keys
    and estimates.
    """
    job_sql_file = (
        resources.files(job.__module__.removesuffix(".jobs"))
        / "sql"
        / f"{job.__name__}.sql"
    )
    if not job_sql_file.is_file():
        return None
    shared_sql_file = resources.files("loanloom.sources") / "sql" / "current_rows.sql"
    return f"{shared_sql_file.read_text()}SELECT * FROM (\n{job_sql_file.read_text()})"


def covers_all_columns(sql: str) -> bool:
    """Return whether a reference query covers all of its job's output columns."""
    return "-- Leaves out" not in sql
