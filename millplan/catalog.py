"""Registry of jobs and the reference SQL queries that define their expected results."""

import re
from functools import cache
from importlib import import_module
from pathlib import Path
from types import ModuleType

from millplan.job import Job

JOB_MODULES = (
    "plans.jobs",
    "sources.jobs",
    "sinks.jobs",
    "operators.jobs",
    "reports.jobs",
    "audits.jobs",
    "allocation.jobs",
    "changes.jobs",
    "structure.jobs",
    "estimates.jobs",
    "streaming.jobs",
    "plans.steps",
)


def get_all_jobs() -> dict[str, Job]:
    """Return all planning jobs in the library, keyed by name."""
    return discover_jobs(*(import_module(f"millplan.{name}") for name in JOB_MODULES))


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if hasattr(value, "is_job")
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the queries in each package's ``sql`` folder, keyed by file stem."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_equivalent_sql(name: str) -> str:
    """Build a DuckDB query over the export tables that returns the same result as the named job.

    The queries are written for clarity, independently of the Spark code, and serve as its test oracle. A
    file's ``-- uses:`` line lists the queries it depends on; a dependency aliased with ``as`` replaces an
    export table in subsequent queries. The ``-- quantities:`` line lists the decimal columns that the job
    returns as doubles.
    """
    ctes = ",\n".join(
        f"{alias} AS (\n{_text(query_name)})"
        for alias, query_name in _resolve_ctes(name).items()
    )
    # Cast via VARCHAR to get the double nearest to the decimal, matching Spark.
    double_casts = ", ".join(
        f"{column}::VARCHAR::DOUBLE AS {column}"
        for column in _listed(name, "quantities")
    )
    columns = f"* REPLACE ({double_casts})" if double_casts else "*"
    return f"WITH {ctes}\nSELECT {columns} FROM {name}"


def _resolve_ctes(reference: str) -> dict[str, str]:
    """Map CTE aliases to query names for a query and its transitive dependencies, in dependency order."""
    name, _, alias = reference.partition(" as ")
    dependencies = {
        key: query_name
        for dependency in _listed(name, "uses")
        for key, query_name in _resolve_ctes(dependency).items()
    }
    return dependencies | {alias or name: name}


def _text(name: str) -> str:
    return sql_files()[name].read_text("utf-8")


def _listed(name: str, directive: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", _text(name), re.MULTILINE)
    return match[1].split(", ") if match else []
