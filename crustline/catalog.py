"""Registry of runnable jobs and the reference SQL that specifies their output."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from crustline.plans import (
    audits,
    clean_database,
    cleaning,
    fact_refresh,
    loading,
    models,
    operations,
    orders,
    prep_time,
    refresh,
    report_packs,
    runners,
    toppings,
    updates,
)
from crustline.streaming import deliveries as delivery_streams
from crustline.streaming import orders as order_streams
from crustline.streaming import pickups as pickup_streams

JOB_MODULES = (
    loading,
    cleaning,
    report_packs,
    refresh,
    clean_database,
    updates,
    fact_refresh,
    audits,
    orders,
    runners,
    prep_time,
    toppings,
    operations,
    models,
    order_streams,
    delivery_streams,
    pickup_streams,
)
SQL_PACKAGES = ("crustline.plans", "crustline.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def specifications() -> dict[str, str]:
    """Return a reference DuckDB query over the raw tables for each job with an exact result.

    The queries are written for clarity, not scale, and the tests compare job output against them.
    A ``.sql`` file may select from another by name; those dependencies are prepended as CTEs.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in SQL_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }

    def resolve_ctes(name: str) -> list[str]:
        sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name])
        deps = [
            cte
            for source in sources
            if source in sql_by_name
            for cte in resolve_ctes(source)
        ]
        return list(dict.fromkeys([*deps, name]))

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_ctes(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in discover_jobs() if name in sql_by_name}
