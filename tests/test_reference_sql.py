"""Every query with reference SQL returns the same rows as that SQL run by DuckDB on the same tables.

Extracts tied on their ordering but different in content are settled the same way on both sides (the
greatest row of the fields a query reads wins, NULL lowest), so the comparison is exact."""

import pytest

from feedtables.plans.sql import reference_sql
from tests.compare import assert_same
from tests.jobs import JOBS

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_root
    base = f"{data_root()}/{scale}"
    assert_same(JOBS[name](spark, base), base, SQL[name])
