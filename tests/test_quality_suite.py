"""The check suite against each check run on its own, landed or not."""

import os

import pytest

from shopmetrics.plans import quality_suite
from shopmetrics.session import new_work_dir
from shopmetrics.warehouse import Warehouse


def one_by_one(tables):
    """Each check's failure count from its own violations, one query per check.

    A check fails with the rows its query returns, except that a relationship
    check counts the orphaned child rows behind each missing key.
    """
    out = {}
    for c in quality_suite.DEFAULT_SUITE:
        bad = quality_suite.violations(c, tables)
        if c.kind == "relationship":
            failures = sum(r.child_rows for r in bad.collect())
        else:
            failures = bad.count()
        out[c.name] = (c.table, c.kind, c.column, c.severity, failures, "pass" if failures == 0 else c.severity)
    return out


def report(df):
    return {
        r.check_name: (r.table_name, r.check_type, r.column_name, r.severity, r.failures, r.status)
        for r in df.collect()
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suite_equals_checks_one_by_one(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(root):
        pytest.skip(f"no tables at {root}")
    tables = Warehouse(spark, root).models()
    suite = quality_suite.run_suite(tables)
    assert tuple(suite.columns) == quality_suite.REPORT_COLUMNS
    want = one_by_one(tables)
    assert report(suite) == want

    landed = Warehouse(spark, root, land_dir=new_work_dir(spark, "suite-test"))
    landed.land_models()
    assert report(quality_suite.run_suite(landed.models())) == want
