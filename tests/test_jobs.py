"""Jobs that write tables: partitioned reports, scope-wise refresh, streaming."""

from __future__ import annotations

import datetime as dt
import glob
import os
from meterdrop.operators.history import scopes_to_refresh
from meterdrop.plans import queries as q
from meterdrop.plans import refresh
from meterdrop.plans.drop import Drop

CUT = dt.datetime(2024, 7, 1)


def _same(a, b):
    cols = b.columns
    return (a.select(*cols).exceptAll(b.select(*cols)).count() == 0
            and b.select(*cols).exceptAll(a.select(*cols)).count() == 0)


def _files(table):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(table, "*", "*", "*", "*.parquet"))}


def test_refresh_replaces_only_changed_scopes(spark, drop_dir, scratch):
    table = os.path.join(scratch, "monthly")
    refresh.build_report_as_of(spark, drop_dir, CUT, table)
    before = _files(table)
    changed = {tuple(r) for r in scopes_to_refresh(Drop(spark, drop_dir).input("meter_files"), CUT)
               .select("retailer", "period", "version").collect()}
    refresh.refresh_changed_scopes(spark, drop_dir, CUT, table)
    after = _files(table)

    def scope_of(path):
        parts = path.split(os.sep)[-4:-1]
        return tuple(p.split("=", 1)[1] for p in parts)

    for path, mtime in before.items():
        if scope_of(path) not in changed:
            assert after.get(path) == mtime, path
    for path in after:
        if path not in before:
            assert scope_of(path) in changed
    assert _same(refresh.read_report(spark, table), q.monthly_consumption_report(spark, drop_dir))
