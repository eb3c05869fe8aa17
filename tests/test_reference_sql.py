"""Each query with reference SQL returns the same rows as DuckDB running that
SQL over the same tables, on the sf0.01 tables and on the odd tables (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from snaptally.plans import catalog, engagement, erasure, facts, people, report
from tests.helpers import assert_same_rows, duckdb_rows

MODULES = [report, catalog, engagement, facts, people, erasure]

CASES = [
    (module, name[: -len("_SQL")].lower(), getattr(module, name))
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("module,query,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, request, folder, module, query, sql):
    root = request.getfixturevalue(folder)
    df = getattr(module, query)(spark, root)
    names, expected = duckdb_rows(root, sql)
    assert_same_rows(df, names, expected)
