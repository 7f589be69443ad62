"""Registry of built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SUBJECTS = "ingest indicators report maps series peers quality upkeep models".split()
_PACKAGES = [
    *(f"wardlens.plans.{subject}" for subject in _SUBJECTS),
    "wardlens.streaming",
]


def all_queries() -> dict[str, Query]:
    """Return each ``queries`` module's public functions by name. Each takes a session and a data folder."""
    modules = [import_module(f"{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_statements() -> dict[str, str]:
    """Return the ``sql_statement`` of each query whose full result can be expressed in SQL."""
    return {
        name: sql_statement(name) for name in all_queries() if name in _load_sql_files()
    }


def sql_statement(name: str) -> str:
    """Build a single DuckDB statement over the input tables from ``sql/<name>.sql``.

    Dependencies declared in the file's ``-- uses:`` lines are included as CTEs.
    """
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = " ".join(
        re.findall(r"^-- uses:(.*)", _load_sql_files()[name], re.MULTILINE)
    ).split()
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
    }
