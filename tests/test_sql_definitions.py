"""Tests that every query with a plain SQL definition matches the result of running that SQL in DuckDB."""

import importlib
import inspect
import pkgutil

import pytest

import shelfline
from shelfline.definitions import SqlDefinitions
from tests.support import assert_same_table, run_sql_definition


def _queries_with_definitions() -> dict:
    definitions = SqlDefinitions()
    module_infos = pkgutil.walk_packages(shelfline.__path__, "shelfline.")
    modules = [
        importlib.import_module(info.name)
        for info in module_infos
        if info.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and name in definitions
    }


QUERIES = _queries_with_definitions()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(spark, odd_dir, name):
    assert_same_table(QUERIES[name](spark, odd_dir), run_sql_definition(name, odd_dir))
