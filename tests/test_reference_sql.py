"""Every query that has reference SQL equals it, on the smallest tables and on the odd ones."""

import pytest

from compare import compare_with_sql, duck_for
from lodestar.plans import jobs as J

NAMES = sorted(J.ORACLE_SQL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(J, name)(spark, folder)
    assert compare_with_sql(df, con, J.ORACLE_SQL[name]) == []
