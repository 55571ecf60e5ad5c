import os

import duckdb
import pytest


@pytest.fixture(scope="session")
def against_sql():
    """Compare a query with its SQL over the tables of a folder, as sets of rows."""
    def compare(df, sql, folder, *names):
        con = duckdb.connect()
        for name in names:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
        expected = con.execute(sql).fetchall()
        columns = [d[0] for d in con.description]
        key = lambda r: tuple((x is None, str(x)) for x in r)
        assert sorted(map(tuple, df.select(*columns).collect()), key=key) == sorted(expected, key=key)
    return compare
