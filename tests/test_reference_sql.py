"""Each query with reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from tallyframe import queries as q
from tallyframe.sql import reference_sql

from .compare import assert_same

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, sf):
    folder = f"{data_dir}/{sf}"
    fn = getattr(q, f"{name}_query", None) or getattr(q, name)
    assert_same(fn(spark, folder), folder, reference_sql()[name])
