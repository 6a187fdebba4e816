"""Reference DuckDB SQL queries that define each plan's expected output from the input tables.

The queries deliberately favor simplicity over scalability. They use whole-symbol windows and nested loops to stay
independent of the Spark implementations that are tested against them. Views used by several queries are in ``shared``.
"""

import re
from importlib.resources import files


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a SQL definition."""
    return sorted(_read_sql_files(files(__name__)))


def build_plan_sql(plan_name: str) -> str:
    """Build a self-contained query for a plan, including the shared views it depends on as CTEs."""
    shared_views = _read_sql_files(files(__name__) / "shared")
    ctes = {}

    def collect_ctes(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
            if name in shared_views and name not in ctes:
                collect_ctes(shared_views[name])
                ctes[name] = f"{name} AS (\n{shared_views[name]})"

    statement = (files(__name__) / f"{plan_name}.sql").read_text()
    collect_ctes(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def _read_sql_files(folder) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }
