"""The catalog jobs against their reference SQL."""

import pytest

from meterdrop.operators import catalog_sql as sql
from meterdrop.plans import queries as q
from tests.compare import assert_same_rows

CASES = [
    ("file_catalog", sql.FILE_CATALOG),
    ("rejected_file_names", sql.REJECTED_FILE_NAMES),
    ("period_discovery", sql.PERIOD_DISCOVERY),
    ("distinct_families", sql.DISTINCT_FAMILIES),
    ("family_versions", sql.FAMILY_VERSIONS),
    ("select_files", sql.SELECT_FILES),
    ("folder_summary", sql.FOLDER_SUMMARY),
    ("family_summary", sql.FAMILY_SUMMARY),
    ("check_requests", sql.CHECK_REQUESTS),
    ("scope_readiness", sql.SCOPE_READINESS),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, drop_dir, name, query):
    assert_same_rows(getattr(q, name)(spark, drop_dir), drop_dir, query)
