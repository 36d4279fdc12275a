"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import importlib

import pytest

from reelspark.plans import reference_sql, reference_sql_names
from tests.support import compare_with_sql, data_dir

PLAN_MODULES = ["profiles", "modelling", "splits", "ingest", "latent", "feed", "predictions", "clean", "history"]


def find_plan(name):
    for module in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"reelspark.plans.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, name, folder):
    plan = find_plan(name)
    df = plan(spark, data_dir(folder))
    compare_with_sql(df, reference_sql(name), data_dir(folder))
