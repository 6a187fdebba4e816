"""DuckDB SQL reference implementations of some of the corpus plans. They assume that input ids are unique."""

from importlib.resources import files


def load_sql(plan: str) -> str:
    return (files(__name__) / f"{plan}.sql").read_text()
