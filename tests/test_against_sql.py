"""Every KPI that has a reference SQL statement must return the same rows as DuckDB running it."""

import importlib
import os

import pytest

from compare import assert_same

MODULES = [
    "chainlens.plans.executive", "chainlens.plans.inventory", "chainlens.plans.suppliers", "chainlens.plans.logistics",
    "chainlens.plans.sales", "chainlens.plans.quality", "chainlens.plans.customers", "chainlens.streaming.streams",
    "chainlens.jobs.loads", "chainlens.plans.replenishment", "chainlens.jobs.receipts",
]


def _cases():
    cases = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[: -len("_SQL")].lower()):
                cases.append(pytest.param(mod, attr[: -len("_SQL")].lower(), id=attr[:-4].lower()))
    return cases


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query", _cases())
def test_matches_sql(spark, data_root, scale, module, query):
    root = os.path.join(data_root, scale)
    df = getattr(module, query)(spark, root)
    assert_same(df, getattr(module, query.upper() + "_SQL"), root)
