"""Reference SQL (DuckDB dialect) for reading validation and dating."""

from meterdrop.operators.catalog_sql import CATALOG_CTES, SCOPE_READINESS_CTES

_TEXT = [f"hora_{i:02d}" for i in range(1, 25)]
_MISSING = "('', 'NA', 'NaN', 'NULL', 'null', 'N/A', 'nan')"
_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def _ok(col: str) -> str:
    return f"({col} IS NULL OR {col} IN {_MISSING} OR regexp_matches({col}, {_NUMBER}))"


_FIRST_BAD = "CASE " + " ".join(f"WHEN NOT {_ok(c)} THEN '{c}'" for c in _TEXT) + " END"
_HOURS = ",\n           ".join(
    f"CASE WHEN regexp_matches({c}, {_NUMBER}) THEN CAST({c} AS DOUBLE) END AS h{c[-2:]}"
    for c in _TEXT)

# Reading files with their date, deduplicated lines, their reasons, and the dated rows.
READING_CTES = r"""
rfiles AS (
    SELECT path, retailer, period, version, serial, size_bytes,
           CASE WHEN regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])$')
                     AND regexp_matches(serial, '^[0-9]{4}$')
                THEN CAST(try_strptime(substr(period, 1, 4) || serial, '%Y%m%d') AS DATE)
           END AS reading_date
    FROM catalog WHERE family = 'aenc'
),
rlines AS (
    SELECT DISTINCT ON (path, source_row) * FROM reading_rows
),
rclassified AS (
    SELECT l.*, f.retailer, f.period, f.version, f.serial, f.reading_date,
           CASE WHEN l.codigo_sic IS NULL THEN 'null_code'
                WHEN (""" + _FIRST_BAD + r""") IS NOT NULL THEN 'bad_number' END AS reason,
           CASE WHEN l.codigo_sic IS NOT NULL THEN """ + _FIRST_BAD + r""" END AS bad_column
    FROM rlines l JOIN rfiles f USING (path)
    WHERE f.reading_date IS NOT NULL
),
dated AS (
    SELECT path, source_row, retailer, period, version, serial, reading_date,
           lower(codigo_sic) AS frontier, impo_expo AS flow, operador_red AS grid_operator,
           """ + _HOURS + r"""
    FROM rclassified WHERE reason IS NULL
)
"""

DATED_READINGS = "WITH " + CATALOG_CTES + "," + READING_CTES + "SELECT * FROM dated"

READING_REJECTS = "WITH " + CATALOG_CTES + "," + READING_CTES + """
SELECT path, source_row, reason, bad_column FROM rclassified WHERE reason IS NOT NULL
"""

ELIGIBLE_CTES = SCOPE_READINESS_CTES + "," + READING_CTES + """,
eligible AS (
    SELECT retailer, period, version, frontier,
           bool_or(flow IS NULL OR flow <> 'OA') AS eligible, count(*) AS "rows"
    FROM dated GROUP BY retailer, period, version, frontier
)
"""

ELIGIBLE_FRONTIERS = "WITH " + ELIGIBLE_CTES + "SELECT * FROM eligible"
