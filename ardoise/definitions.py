"""Reference definitions of the job outputs, in plain single-node SQL.

Each ``sql/<name>.sql`` file next to the jobs is a DuckDB query over the input tables. It is the
most concise description of a job's business rules, and the tests validate the job against it. A
file that depends on the results of other queries lists them in a ``-- uses:`` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_PACKAGES = ("ardoise.plans", "ardoise.streaming")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in _PACKAGES
        for entry in files(package).joinpath("sql").iterdir()
        if entry.name.endswith(".sql")
    }


def list_definition_names() -> list[str]:
    """Return the sorted names of all jobs and shared steps that have a SQL definition."""
    return sorted(_load_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a single query for a definition, with its dependencies as CTEs in topological order."""
    sql_by_name = _load_sql_files()
    deps = {}
    pending = [name]
    while pending:
        step = pending.pop()
        uses_match = re.search(r"^-- uses:(.*)$", sql_by_name[step], re.MULTILINE)
        deps[step] = re.findall(r"\w+", uses_match[1]) if uses_match else []
        pending += [dep for dep in deps[step] if dep not in deps]
    ctes = (
        f"{step} AS (\n{sql_by_name[step]})"
        for step in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
