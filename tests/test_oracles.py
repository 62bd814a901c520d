"""Every query that has a SQL statement of its result must agree with DuckDB."""

from __future__ import annotations

import pytest

from surtidor.plans import jobs, reports
from surtidor.streaming import alerts
from surtidor.streaming import jobs as streams
from surtidor.plans.oracles import oracle_queries
from tests.compare import diff, duck

ORACLES = oracle_queries()
FOLDERS = ["sf0.001", "odd"]


def _query(name: str):
    for module in (jobs, reports, streams, alerts):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    result = _query(name)(spark, root)
    got = result.collect()
    want = duck(root, ORACLES[name])
    assert len(result.columns) == len(want[0]) if want else True
    problem = diff(got, want)
    assert not problem, f"{name} on {folder}:\n{problem}"
