"""The ready-made queries of all packages, by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "sources", "quality", "analytics", "streaming", "models")

Query = Callable[[SparkSession, str], DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """The public functions of one package's ``queries`` module."""
    module = import_module(f"tickframe.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Every query; each takes a session and a landing folder."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
