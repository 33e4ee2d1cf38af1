"""Every job with reference SQL returns the same rows as DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from rxledger import jobs
from rxledger.oracle import reference_sql

from .compare import duckdb_rows, same_rows

REFERENCES = reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCES))
@pytest.mark.parametrize("folder_fixture", ["odd_dir", "small_dir"])
def test_matches_reference(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    result = getattr(jobs, name)(spark, folder)
    names, ref = duckdb_rows(folder, REFERENCES[name])
    assert result.columns == names, f"columns differ: {result.columns} vs {names}"
    problem = same_rows([tuple(r) for r in result.collect()], ref)
    assert problem is None, problem
