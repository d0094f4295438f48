"""Each job equals its reference SQL run by DuckDB over the same tables."""

from collections import Counter

import duckdb
import pytest

from shopmetrics import jobs
from shopmetrics.oracles import oracle_queries

FEED_TABLES = ("customer_feed", "product_feed", "order_feed", "click_lines", "customer", "orders", "lineitem", "events")
SCALES = ("sf0.01", "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    import os

    root = os.path.join(data_dir, request.param)
    if not os.path.exists(root):
        pytest.skip(f"no tables at {root}")
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, scale, name):
    root, con = scale
    df = getattr(jobs, name)(spark, root)
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(tuple(r) for r in con.execute(oracle_queries()[name]).fetchall())
    assert sum(got.values()) == sum(want.values())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
