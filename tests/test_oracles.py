"""Each query with SQL equals that SQL on the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from fleetveil.plans import folder

from oracle import compare, sql_names


@pytest.mark.parametrize("name", sql_names())
def test_query_matches_sql(spark, medium, name):
    missing, extra = compare(getattr(folder, name)(spark, medium), medium, name)
    assert not missing and not extra, (missing[:3], extra[:3])
