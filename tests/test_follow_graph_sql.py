"""Every job with reference SQL against it, on a small and a dirty data set."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck, tables_dir
from trigon.plans import edge_text, exports, follow_graph, incremental, removal
from trigon.plans import sql

MODULES = [follow_graph, edge_text, exports, incremental, removal]


def job_for(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, name, dataset):
    tables = tables_dir(dataset)
    assert_same(job_for(name)(spark, tables), duck(tables), sql.load(name))
