"""Members' monthly statements equal reference SQL and carry over from month to month."""

import pytest

from loyalspark import schemas
from loyalspark.operators import statements as operators
from loyalspark.plans import statements
from tests.conftest import duck


def plain(value):
    if isinstance(value, dict):
        return tuple(value.values())
    if isinstance(value, list):
        return [plain(item) for item in value]
    return value


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_statements_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(plain(v) for v in row.asDict(recursive=True).values())
           for row in statements.member_statements(spark, data_dir).collect()]
    expected = [tuple(plain(v) for v in row) for row in duck(data_dir).execute(statements.MEMBER_STATEMENTS_SQL).fetchall()]
    assert sorted(got, key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])
    assert any(row[-1] for row in got) and any(row[5] for row in got)
    last = {}
    for row in sorted(got, key=lambda r: r[:3]):
        assert row[3] == last.get(row[0], 0)
        last[row[0]] = row[6]


def test_statements_of_empty_tables(spark):
    empty = [spark.createDataFrame([], schema) for schema in (schemas.PURCHASES, schemas.TREATMENTS)]
    assert operators.member_statements(*empty).count() == 0
