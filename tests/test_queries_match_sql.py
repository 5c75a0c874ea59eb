"""Compare each built-in analysis that can be expressed in SQL with its DuckDB reference query."""

import importlib
import importlib.util

import pytest

from shoptrail.cli import ANALYSES
from tests.support import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    module = f"{ANALYSES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in ANALYSES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, generated, odd, empty, name):
    assert_matches_sql(
        spark, ANALYSES[name], get_reference_sql(name), generated, odd, empty
    )


@pytest.mark.parametrize(
    "name", [name for name in ANALYSES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty, name):
    expected_row_counts = {
        "approx_distinct_counts": 1,
        "approx_feature_medians": 8,
        "kmeans_from_centres": 5,
        "dashboard_job": 11,
    }
    assert len(ANALYSES[name](spark, empty).collect()) == expected_row_counts.get(
        name, 0
    )
