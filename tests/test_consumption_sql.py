"""Reading, factor and consumption jobs against their reference SQL."""

import pytest

from meterdrop.operators import consumption_sql as csql
from meterdrop.operators import factors_sql as fsql
from meterdrop.operators import readings_sql as rsql
from meterdrop.plans import queries as q
from tests.compare import assert_same_rows

CASES = [
    ("dated_readings", rsql.DATED_READINGS),
    ("reading_rejects", rsql.READING_REJECTS),
    ("eligible_frontiers", rsql.ELIGIBLE_FRONTIERS),
    ("factor_snapshots", fsql.FACTOR_SNAPSHOTS),
    ("factor_rejects", fsql.FACTOR_REJECTS),
    ("factor_state", fsql.FACTOR_STATE),
    ("factor_state_by_snapshot", fsql.FACTOR_STATE_BY_SNAPSHOT),
    ("factor_changes", fsql.FACTOR_CHANGES),
    ("factor_divisors", fsql.FACTOR_DIVISORS),
    ("code_case_variants", fsql.CODE_CASE_VARIANTS),
    ("adjusted_readings", csql.ADJUSTED_READINGS),
    ("monthly_consumption_report", csql.MONTHLY_CONSUMPTION_REPORT),
    ("daily_consumption_report", csql.DAILY_CONSUMPTION_REPORT),
    ("daily_report_index", csql.DAILY_REPORT_INDEX),
    ("degenerate_factors", csql.DEGENERATE_FACTORS),
    ("version_comparison", csql.VERSION_COMPARISON),
    ("grid_operator_consumption", csql.GRID_OPERATOR_CONSUMPTION),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, drop_dir, name, query):
    assert_same_rows(getattr(q, name)(spark, drop_dir), drop_dir, query)
