"""Reference SQL (DuckDB dialect) for requests, quarantine and listing history."""

from meterdrop.operators.catalog_sql import CATALOG_CTES, CHECK_REQUESTS_CTES, CHECKED_CTE
from meterdrop.operators.consumption_sql import CONSUMPTION_CTES

REQUESTED_REPORTS = "WITH " + CONSUMPTION_CTES + "," + CHECKED_CTE + """
SELECT q.request_id, m.retailer, m.period, m.version, m.frontier, m.flow,
       m.consumption_or, m.consumption_stn
FROM checked q JOIN monthly m
  ON m.retailer = q.retailer AND m.period = q.period
 AND (q.version IS NULL OR m.version = q.version)
WHERE q.reason IS NULL AND q.family = 'aenc'
"""

REQUESTED_SUMMARIES = "WITH " + CHECK_REQUESTS_CTES + """,
folder_summary AS (
    SELECT retailer, period, family, version,
           arg_min(serial, list_pos) || ' - ' || arg_max(serial, list_pos) AS serial_range
    FROM catalog GROUP BY retailer, period, family, version
)
SELECT q.request_id, s.retailer, s.period, s.family, s.version, s.serial_range
FROM checked q JOIN folder_summary s
  ON s.retailer = q.retailer AND s.period = q.period
 AND (q.version IS NULL OR s.version = q.version)
WHERE q.reason IS NULL AND q.family IS NULL
"""

REJECTED_INPUTS = "WITH " + CONSUMPTION_CTES + """,
names AS (
    SELECT path, reason FROM (
        SELECT DISTINCT path, string_split(path, '/') AS seg,
               regexp_extract(path, '[^/]*$', 0) AS file_name FROM meter_files) p,
    LATERAL (SELECT CASE
          WHEN NOT (len(seg) = 7 AND seg[1] = '' AND seg[2] = 'UsuariosK' AND seg[4] = 'SIC'
                    AND seg[5] = 'COMERCIA' AND seg[3] <> '' AND seg[6] <> '' AND seg[7] <> '')
            THEN 'bad_path'
          WHEN strpos(file_name, '.') = 0 OR right(file_name, 1) = '.' THEN 'no_extension'
          WHEN length(file_name) - length(replace(file_name, '.', '')) > 1 THEN 'extra_dots'
          WHEN NOT regexp_matches(split_part(file_name, '.', 1), '[0-9]') THEN 'no_serial'
        END AS reason)
    WHERE reason IS NOT NULL
)
SELECT 'name' AS kind, path, NULL::INTEGER AS source_row, NULL AS retailer, NULL AS period,
       NULL AS version, reason FROM names
UNION ALL
SELECT 'file', path, NULL, retailer, period, version, 'bad_date' FROM rfiles
WHERE reading_date IS NULL
UNION ALL
SELECT 'file', path, NULL, retailer, period, version, 'empty' FROM catalog
WHERE family IN ('aenc', 'tfroc') AND size_bytes = 0
UNION ALL
SELECT 'row', path, source_row, retailer, period, version, reason FROM rclassified
WHERE reason IS NOT NULL
UNION ALL
SELECT 'row', path, source_row, retailer, period, version, reason FROM fclassified
WHERE reason IS NOT NULL
UNION ALL
SELECT 'scope', NULL, NULL, retailer, period, version,
       CASE WHEN tfroc_files = 0 THEN 'no_factor_files' ELSE 'no_reading_files' END
FROM readiness WHERE NOT (aenc_files > 0 AND tfroc_files > 0)
"""

CATALOG_AS_OF = "WITH " + CATALOG_CTES.replace(
    "FROM meter_files)", "FROM meter_files WHERE listed_at <= TIMESTAMP '2024-07-01 00:00:00')") + """
SELECT path, retailer, period, file_name, family, serial, version, size_bytes, modified_at,
       list_pos, is_first FROM catalog
"""

SCOPES_TO_REFRESH = "WITH " + CATALOG_CTES + """,
changed AS (
    SELECT DISTINCT a.path FROM meter_files a
    WHERE a.listed_at > TIMESTAMP '2024-07-01 00:00:00'
      AND NOT EXISTS (SELECT 1 FROM meter_files b
                      WHERE b.path = a.path AND b.modified_at = a.modified_at
                        AND b.listed_at <= TIMESTAMP '2024-07-01 00:00:00')
)
SELECT retailer, period, version, count(*) AS changed_files
FROM catalog JOIN changed USING (path)
WHERE family IN ('aenc', 'tfroc')
GROUP BY ALL
"""

REPUBLISHED_FILES = """
WITH latest AS (
    SELECT path, size_bytes FROM (
        SELECT *, row_number() OVER (
            PARTITION BY path ORDER BY listed_at DESC, modified_at DESC, size_bytes DESC) AS rn
        FROM meter_files) WHERE rn = 1
)
SELECT m.path, count(DISTINCT m.modified_at) AS publications,
       min(m.modified_at) AS first_modified_at, max(m.modified_at) AS last_modified_at,
       any_value(l.size_bytes) AS last_size_bytes
FROM meter_files m JOIN latest l USING (path)
GROUP BY m.path HAVING count(DISTINCT m.modified_at) >= 2
"""

REDELIVERED_FILES = """
SELECT 'reading_rows' AS source_table, path, count(*) AS "rows",
       count(*) - count(DISTINCT source_row) AS extra_rows
FROM reading_rows GROUP BY path HAVING count(*) > count(DISTINCT source_row)
UNION ALL
SELECT 'factor_rows', path, count(*), count(*) - count(DISTINCT source_row)
FROM factor_rows GROUP BY path HAVING count(*) > count(DISTINCT source_row)
"""
