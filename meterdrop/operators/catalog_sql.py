"""Reference SQL (DuckDB dialect) for the catalog reports.

Each constant is a complete query over the drop tables registered as views
under their own names; tests compare the Spark jobs with them.
"""

# Latest observation per path, the parsed name, and the folder ranks.
CATALOG_CTES = r"""
latest AS (
    SELECT path, size_bytes, modified_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY path ORDER BY listed_at DESC, modified_at DESC, size_bytes DESC) AS rn
        FROM meter_files) WHERE rn = 1
),
named AS (
    SELECT *, regexp_extract(path, '[^/]*$', 0) AS file_name,
           string_split(path, '/') AS seg
    FROM latest
),
parsed AS (
    SELECT path, seg[3] AS retailer, seg[6] AS period, file_name,
           regexp_extract(split_part(file_name, '.', 1), '^[^0-9]*', 0) AS family,
           split_part(file_name, '.', 1) AS stem, split_part(file_name, '.', 2) AS version,
           size_bytes, modified_at
    FROM named
    WHERE len(seg) = 7 AND seg[1] = '' AND seg[2] = 'UsuariosK' AND seg[4] = 'SIC'
      AND seg[5] = 'COMERCIA' AND seg[3] <> '' AND seg[6] <> '' AND seg[7] <> ''
      AND length(file_name) - length(replace(file_name, '.', '')) = 1
      AND split_part(file_name, '.', 2) <> ''
      AND regexp_matches(split_part(file_name, '.', 1), '[0-9]')
),
ranked AS (
    SELECT path, retailer, period, file_name, family,
           substr(stem, length(family) + 1) AS serial, version, size_bytes, modified_at,
           row_number() OVER (PARTITION BY retailer, period ORDER BY file_name) AS list_pos
    FROM parsed
),
catalog AS (
    SELECT *, list_pos = min(list_pos) OVER (PARTITION BY retailer, period, family, version)
           AS is_first
    FROM ranked
)
"""

FILE_CATALOG = "WITH " + CATALOG_CTES + """
SELECT path, retailer, period, file_name, family, serial, version, size_bytes, modified_at,
       list_pos, is_first FROM catalog
"""

REJECTED_FILE_NAMES = r"""
WITH p AS (
    SELECT DISTINCT path, regexp_extract(path, '[^/]*$', 0) AS file_name,
           string_split(path, '/') AS seg FROM meter_files
),
r AS (
    SELECT path, file_name,
        CASE
          WHEN NOT (len(seg) = 7 AND seg[1] = '' AND seg[2] = 'UsuariosK' AND seg[4] = 'SIC'
                    AND seg[5] = 'COMERCIA' AND seg[3] <> '' AND seg[6] <> '' AND seg[7] <> '')
            THEN 'bad_path'
          WHEN strpos(file_name, '.') = 0 OR right(file_name, 1) = '.' THEN 'no_extension'
          WHEN length(file_name) - length(replace(file_name, '.', '')) > 1 THEN 'extra_dots'
          WHEN NOT regexp_matches(split_part(file_name, '.', 1), '[0-9]') THEN 'no_serial'
        END AS reason
    FROM p
)
SELECT path, file_name, reason FROM r WHERE reason IS NOT NULL
"""

PERIOD_DISCOVERY = "WITH " + CATALOG_CTES + """
SELECT retailer, period, count(*) AS files FROM catalog GROUP BY retailer, period
"""

DISTINCT_FAMILIES = "WITH " + CATALOG_CTES + """
SELECT retailer, period, family, min(list_pos) AS first_pos FROM catalog
GROUP BY retailer, period, family
"""

FAMILY_VERSIONS = "WITH " + CATALOG_CTES + """
SELECT retailer, period, family, version, count(*) AS files, min(list_pos) AS first_pos
FROM catalog GROUP BY retailer, period, family, version
"""

SELECT_FILES = "WITH " + CATALOG_CTES + """
SELECT path, retailer, period, serial, version, list_pos, is_first FROM catalog
WHERE family = 'tfroc' AND version = 'TxR'
"""

FOLDER_SUMMARY_CTES = CATALOG_CTES + """,
folder_summary AS (
    SELECT retailer, period, family, version,
           arg_min(serial, list_pos) || ' - ' || arg_max(serial, list_pos) AS serial_range
    FROM catalog GROUP BY retailer, period, family, version
)
"""

FOLDER_SUMMARY = "WITH " + FOLDER_SUMMARY_CTES + "SELECT * FROM folder_summary"

FAMILY_SUMMARY = "WITH " + FOLDER_SUMMARY_CTES + "SELECT * FROM folder_summary WHERE family = 'aenc'"

CHECKED_CTE = """
checked AS (
    SELECT q.request_id, q.retailer, q.period, q.family, q.version,
        CASE
          WHEN NOT EXISTS (SELECT 1 FROM catalog c
                           WHERE c.retailer = q.retailer AND c.period = q.period)
            THEN 'unknown_folder'
          WHEN q.family IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM catalog c WHERE c.retailer = q.retailer AND c.period = q.period
                  AND c.family = q.family)
            THEN 'unknown_family'
          WHEN q.version IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM catalog c WHERE c.retailer = q.retailer AND c.period = q.period
                  AND c.version = q.version AND (q.family IS NULL OR c.family = q.family))
            THEN 'unknown_version'
        END AS reason
    FROM report_requests q
)
"""

CHECK_REQUESTS_CTES = CATALOG_CTES + "," + CHECKED_CTE

CHECK_REQUESTS = "WITH " + CHECK_REQUESTS_CTES + """
SELECT request_id, reason IS NULL AS valid, reason FROM checked
"""

SCOPE_READINESS_CTES = CATALOG_CTES + """,
readiness AS (
    SELECT retailer, period, version,
           count(*) FILTER (WHERE family = 'aenc') AS aenc_files,
           count(*) FILTER (WHERE family = 'tfroc') AS tfroc_files
    FROM catalog WHERE family IN ('aenc', 'tfroc')
    GROUP BY retailer, period, version
)
"""

SCOPE_READINESS = "WITH " + SCOPE_READINESS_CTES + """
SELECT *, aenc_files > 0 AND tfroc_files > 0 AS ready FROM readiness
"""
