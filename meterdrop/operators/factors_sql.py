"""Reference SQL (DuckDB dialect) for snapshots, the factor fold and divisors.

The fold is stated per code: the state changes at the first later row that
matches none of the code's first-file rows, and from then on holds max(n, 1)
copies of the latest later row.
"""

from meterdrop.operators.catalog_sql import CATALOG_CTES

_MISSING = "('', 'NA', 'NaN', 'NULL', 'null', 'N/A', 'nan')"
_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

FACTOR_CTES = r"""
ffiles AS (
    SELECT path, retailer, period, version, serial, list_pos, is_first
    FROM catalog WHERE family = 'tfroc'
),
flines AS (
    SELECT DISTINCT ON (path, source_row) * FROM factor_rows
),
fclassified AS (
    SELECT l.*, f.retailer, f.period, f.version, f.serial, f.list_pos, f.is_first,
           CASE WHEN l.codigo_frontera IS NULL THEN 'null_code'
                WHEN NOT (l.factor_de_perdidas IS NULL OR l.factor_de_perdidas IN """ + _MISSING + r"""
                          OR regexp_matches(l.factor_de_perdidas, """ + _NUMBER + r"""))
                  THEN 'bad_number' END AS reason
    FROM flines l JOIN ffiles f USING (path)
),
snapshots AS (
    SELECT path, source_row, retailer, period, version, serial, list_pos, is_first,
           codigo_frontera AS code,
           CASE WHEN regexp_matches(factor_de_perdidas, """ + _NUMBER + r""")
                THEN CAST(factor_de_perdidas AS DOUBLE) END AS factor,
           nivel_de_tension AS voltage_level, agente_importa AS importer,
           agente_exporta AS exporter
    FROM fclassified WHERE reason IS NULL
),
seed AS (
    SELECT retailer, period, version, code, factor, voltage_level, importer, exporter,
           count(*) AS copies
    FROM snapshots WHERE is_first
    GROUP BY ALL
),
seed_n AS (
    SELECT retailer, period, version, code, sum(copies) AS n FROM seed GROUP BY ALL
),
cut AS (
    SELECT * FROM (
        SELECT retailer, period, version, serial, list_pos, code, factor, voltage_level,
               importer, exporter,
               row_number() OVER (PARTITION BY retailer, period, version, list_pos, code
                                  ORDER BY source_row DESC) AS rn
        FROM snapshots WHERE NOT is_first) WHERE rn = 1
),
cut_flagged AS (
    SELECT c.*, NOT EXISTS (
        SELECT 1 FROM seed s
        WHERE s.retailer = c.retailer AND s.period = c.period AND s.version = c.version
          AND s.code = c.code AND s.factor IS NOT DISTINCT FROM c.factor
          AND s.voltage_level IS NOT DISTINCT FROM c.voltage_level
          AND s.importer IS NOT DISTINCT FROM c.importer
          AND s.exporter IS NOT DISTINCT FROM c.exporter) AS is_new
    FROM cut c
),
changed_codes AS (
    SELECT retailer, period, version, code, factor, voltage_level, importer, exporter FROM (
        SELECT *, row_number() OVER (PARTITION BY retailer, period, version, code
                                     ORDER BY list_pos DESC) AS last_rn,
               bool_or(is_new) OVER (PARTITION BY retailer, period, version, code) AS changed
        FROM cut_flagged)
    WHERE last_rn = 1 AND changed
),
state AS (
    SELECT c.retailer, c.period, c.version, c.code, c.factor, c.voltage_level, c.importer,
           c.exporter, greatest(coalesce(n.n, 0), 1) AS copies
    FROM changed_codes c LEFT JOIN seed_n n USING (retailer, period, version, code)
    UNION ALL
    SELECT s.* FROM seed s
    WHERE NOT EXISTS (SELECT 1 FROM changed_codes c
                      WHERE c.retailer = s.retailer AND c.period = s.period
                        AND c.version = s.version AND c.code = s.code)
),
divisors AS (
    SELECT retailer, period, version, lower(code) AS frontier,
           CASE WHEN bool_or(factor IS NULL) THEN NULL ELSE sum(factor * copies) END AS divisor,
           sum(copies) AS state_rows
    FROM state GROUP BY ALL
)
"""

FACTOR_SNAPSHOTS = "WITH " + CATALOG_CTES + "," + FACTOR_CTES + "SELECT * FROM snapshots"

FACTOR_REJECTS = "WITH " + CATALOG_CTES + "," + FACTOR_CTES + """
SELECT path, source_row, reason FROM fclassified WHERE reason IS NOT NULL
"""

FACTOR_STATE = "WITH " + CATALOG_CTES + "," + FACTOR_CTES + "SELECT * FROM state"

FACTOR_DIVISORS = "WITH " + CATALOG_CTES + "," + FACTOR_CTES + "SELECT * FROM divisors"

CODE_CASE_VARIANTS = "WITH " + CATALOG_CTES + "," + FACTOR_CTES + """
SELECT retailer, period, version, lower(code) AS frontier,
       list_sort(list(DISTINCT code)) AS spellings
FROM state GROUP BY ALL HAVING count(DISTINCT code) >= 2
"""

# The state after each snapshot file, and the rows each file changes.  The
# state after file k holds, for a code that has changed by k, the latest later
# row up to k; otherwise its seed rows.  A change is a cut row that is not in
# the state after the previous file.
FACTOR_STEPS_CTES = FACTOR_CTES + """,
fidx AS (
    SELECT *, row_number() OVER (PARTITION BY retailer, period, version ORDER BY list_pos)
              AS file_idx
    FROM (SELECT DISTINCT retailer, period, version, serial, list_pos FROM snapshots)
),
cutx AS (
    SELECT c.*, f.file_idx FROM cut_flagged c
    JOIN fidx f USING (retailer, period, version, list_pos)
),
first_change AS (
    SELECT retailer, period, version, code, min(file_idx) FILTER (WHERE is_new) AS e
    FROM cutx GROUP BY ALL
),
codes AS (
    SELECT DISTINCT retailer, period, version, code FROM seed
    UNION SELECT DISTINCT retailer, period, version, code FROM cutx
),
grid AS (
    SELECT f.retailer, f.period, f.version, f.serial, f.list_pos, f.file_idx, c.code,
           fc.e, coalesce(n.n, 0) AS n
    FROM fidx f JOIN codes c USING (retailer, period, version)
    LEFT JOIN first_change fc USING (retailer, period, version, code)
    LEFT JOIN seed_n n USING (retailer, period, version, code)
),
steps AS (
    SELECT g.retailer, g.period, g.version, g.serial, g.list_pos, g.file_idx, s.code,
           s.factor, s.voltage_level, s.importer, s.exporter, s.copies
    FROM grid g JOIN seed s USING (retailer, period, version, code)
    WHERE g.e IS NULL OR g.file_idx < g.e
    UNION ALL
    SELECT g.retailer, g.period, g.version, g.serial, g.list_pos, g.file_idx, g.code,
           l.factor, l.voltage_level, l.importer, l.exporter, greatest(g.n, 1)
    FROM grid g, LATERAL (
        SELECT * FROM cutx c
        WHERE c.retailer = g.retailer AND c.period = g.period AND c.version = g.version
          AND c.code = g.code AND c.file_idx <= g.file_idx
        ORDER BY c.file_idx DESC LIMIT 1) l
    WHERE g.e IS NOT NULL AND g.file_idx >= g.e
)
"""

FACTOR_STATE_BY_SNAPSHOT = "WITH " + CATALOG_CTES + "," + FACTOR_STEPS_CTES + """
SELECT retailer, period, version, serial, list_pos, code, factor, voltage_level, importer,
       exporter, copies FROM steps
"""

FACTOR_CHANGES = "WITH " + CATALOG_CTES + "," + FACTOR_STEPS_CTES + """
SELECT c.retailer, c.period, c.version, c.serial, c.list_pos, c.code, c.factor,
       c.voltage_level, c.importer, c.exporter,
       CASE WHEN EXISTS (SELECT 1 FROM steps p
                         WHERE p.retailer = c.retailer AND p.period = c.period
                           AND p.version = c.version AND p.file_idx = c.file_idx - 1
                           AND p.code = c.code)
            THEN 'update' ELSE 'insert' END AS action
FROM cutx c
WHERE NOT EXISTS (
    SELECT 1 FROM steps p
    WHERE p.retailer = c.retailer AND p.period = c.period AND p.version = c.version
      AND p.file_idx = c.file_idx - 1 AND p.code = c.code
      AND p.factor IS NOT DISTINCT FROM c.factor
      AND p.voltage_level IS NOT DISTINCT FROM c.voltage_level
      AND p.importer IS NOT DISTINCT FROM c.importer
      AND p.exporter IS NOT DISTINCT FROM c.exporter)
"""
