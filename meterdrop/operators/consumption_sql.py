"""Reference SQL (DuckDB dialect) for the loss-adjusted consumption reports."""

from meterdrop.operators.factors_sql import FACTOR_CTES
from meterdrop.operators.readings_sql import ELIGIBLE_CTES

_H = [f"h{i:02d}" for i in range(1, 25)]
_ADJ = ",\n           ".join(
    f"CASE WHEN eligible THEN (CASE WHEN divisor_used = 0 THEN {h} * 'inf'::DOUBLE "
    f"ELSE {h} / divisor_used END) ELSE {h} END AS a{h}" for h in _H)
_STN = " + ".join(f"coalesce({h}, 0)" for h in _H)
_OR = " + ".join(f"coalesce(CASE WHEN isnan(a{h}) THEN 0 ELSE a{h} END, 0)" for h in _H)

CONSUMPTION_CTES = ELIGIBLE_CTES + "," + FACTOR_CTES + """,
terms AS (
    SELECT e.retailer, e.period, e.version, e.frontier, e.eligible,
           d.frontier IS NOT NULL AS found, d.divisor, coalesce(d.state_rows, 0) AS state_rows,
           CASE WHEN d.frontier IS NULL THEN 0.0
                WHEN d.divisor IS NULL THEN 'nan'::DOUBLE ELSE d.divisor END AS divisor_value,
           CASE WHEN d.frontier IS NULL THEN 'missing' WHEN d.divisor IS NULL THEN 'null'
                WHEN d.divisor = 0 THEN 'zero' WHEN d.state_rows > 1 THEN 'multiple'
           END AS degenerate
    FROM eligible e
    JOIN readiness r ON r.retailer = e.retailer AND r.period = e.period
                    AND r.version = e.version AND r.aenc_files > 0 AND r.tfroc_files > 0
    LEFT JOIN divisors d ON d.retailer = e.retailer AND d.period = e.period
                        AND d.version = e.version AND d.frontier = e.frontier
),
adj AS (
    SELECT x.*, t.eligible,
           CASE WHEN t.eligible THEN t.divisor_value END AS divisor_used,
           CASE WHEN t.eligible THEN coalesce(t.degenerate, 'ok') END AS factor_status
    FROM dated x JOIN terms t USING (retailer, period, version, frontier)
),
adj2 AS (
    SELECT *, """ + _ADJ + """
    FROM adj
),
adjusted AS (
    SELECT path, source_row, retailer, period, version, frontier, flow, reading_date,
           eligible, divisor_used, factor_status,
           """ + _STN + """ AS consumption_stn,
           """ + _OR + """ AS consumption_or
    FROM adj2
),
monthly AS (
    SELECT retailer, period, version, frontier, flow,
           coalesce(sum(CASE WHEN isnan(consumption_or) THEN 0 ELSE consumption_or END), 0)
             AS consumption_or,
           sum(consumption_stn) AS consumption_stn
    FROM adjusted WHERE flow IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT retailer, period, version, frontier, flow, reading_date,
           coalesce(sum(CASE WHEN isnan(consumption_or) THEN 0 ELSE consumption_or END), 0)
             AS consumption_or
    FROM adjusted WHERE flow IS NOT NULL GROUP BY ALL
)
"""

_PREFIX = "WITH " + CONSUMPTION_CTES

ADJUSTED_READINGS = _PREFIX + "SELECT * FROM adjusted"

MONTHLY_CONSUMPTION_REPORT = _PREFIX + "SELECT * FROM monthly"

DAILY_CONSUMPTION_REPORT = _PREFIX + "SELECT * FROM daily"

DAILY_REPORT_INDEX = _PREFIX + """
SELECT retailer, period, version, frontier, flow, reading_date,
       row_number() OVER (PARTITION BY retailer, period, version
                          ORDER BY frontier, reading_date, flow) - 1 AS row_index
FROM daily
"""

DEGENERATE_FACTORS = _PREFIX + """
SELECT retailer, period, version, frontier, degenerate AS factor_status,
       divisor, state_rows
FROM terms WHERE eligible AND degenerate IS NOT NULL
"""

VERSION_COMPARISON = _PREFIX + """
, later AS (SELECT * FROM monthly WHERE version <> 'TxF'),
base AS (SELECT * FROM monthly WHERE version = 'TxF'),
pairs AS (
    SELECT v.retailer, v.period, v.version, k.frontier, k.flow
    FROM (SELECT DISTINCT retailer, period, version FROM later) v
    JOIN (SELECT retailer, period, version, frontier, flow FROM later
          UNION SELECT retailer, period, version, frontier, flow FROM base) k
      ON k.retailer = v.retailer AND k.period = v.period
     AND (k.version = v.version OR k.version = 'TxF')
    GROUP BY ALL
)
SELECT p.retailer, p.period, p.version, p.frontier, p.flow,
       b.consumption_or AS base_or, b.consumption_stn AS base_stn,
       l.consumption_or, l.consumption_stn,
       l.consumption_or - b.consumption_or AS delta_or,
       l.consumption_stn - b.consumption_stn AS delta_stn
FROM pairs p
LEFT JOIN later l ON l.retailer = p.retailer AND l.period = p.period
                 AND l.version = p.version AND l.frontier = p.frontier AND l.flow = p.flow
LEFT JOIN base b ON b.retailer = p.retailer AND b.period = p.period
                AND b.frontier = p.frontier AND b.flow = p.flow
"""

GRID_OPERATOR_CONSUMPTION = _PREFIX + """
, operator_rows AS (
    SELECT retailer, period, version, grid_operator, flow, frontier,
           """ + _STN + """ AS consumption_stn,
           """ + _OR + """ AS consumption_or
    FROM adj2 WHERE flow IS NOT NULL
),
shares AS (
    SELECT retailer, period, version, grid_operator, flow, frontier,
           count(*) AS reading_rows,
           coalesce(sum(CASE WHEN isnan(consumption_or) THEN 0 ELSE consumption_or END), 0)
             AS consumption_or,
           sum(consumption_stn) AS consumption_stn
    FROM operator_rows GROUP BY ALL
)
SELECT retailer, period, version, grid_operator, flow,
       count(*) AS frontiers, sum(reading_rows)::BIGINT AS reading_rows,
       coalesce(sum(CASE WHEN isnan(consumption_or) THEN 0 ELSE consumption_or END), 0)
         AS consumption_or,
       sum(consumption_stn) AS consumption_stn
FROM shares GROUP BY ALL
"""
