"""Loss-adjusted consumption of each metering point.

Readings are published at transmission level (STN).  Dividing each hour by
the frontier's loss factor refers the energy to the grid operator's level
(OR).  A frontier is divided when any of its rows in the scope has a flow other
than ``OA`` (embedded); then all of its rows are divided, ``OA`` rows included.
The divisor is the sum of the frontier's final factor rows; a missing factor
divides by 0 and a null factor by NaN, under floating-point rules.

``lines`` below are accepted rows of ``readings.line_totals``.  Reports total them
first, and only the totals meet divisors and scopes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterdrop import SCOPE
from meterdrop.functions.arith import sum_skip_nan

EMBEDDED_FLOW = "OA"
BASE_VERSION = "TxF"
ADJUSTED_COLUMNS = ["path", "source_row", *SCOPE, "frontier", "flow", "reading_date",
                    "eligible", "divisor_used", "factor_status",
                    "consumption_stn", "consumption_or"]


def _divides() -> Column:
    return F.col("flow").isNull() | (F.col("flow") != F.lit(EMBEDDED_FLOW))


def eligible_frontiers(lines: DataFrame) -> DataFrame:
    """Per scope and frontier: whether its readings are divided, and its row count."""
    return (lines.groupBy(*SCOPE, "frontier")
            .agg(F.bool_or(_divides()).alias("eligible"),
                 F.count(F.lit(1)).alias("rows")))


def _with_divisors(rows: DataFrame, divisors: DataFrame) -> DataFrame:
    """Add each frontier's divisor, its number of state rows, and its status.

    The status is null for a divisor of one row that is neither null nor 0.
    """
    found = divisors.withColumn("found", F.lit(True))
    divisor, state_rows = F.col("divisor"), F.coalesce("state_rows", F.lit(0).cast("bigint"))
    status = (F.when(F.col("found").isNull(), F.lit("missing"))
              .when(divisor.isNull(), F.lit("null"))
              .when(divisor == 0, F.lit("zero"))
              .when(state_rows > 1, F.lit("multiple")))
    return (rows.join(found, SCOPE + ["frontier"], "left")
            .withColumns({"state_rows": state_rows, "status": status}).drop("found"))


def _ready(rows: DataFrame, readiness: DataFrame) -> DataFrame:
    return rows.join(readiness.where("ready").select(*SCOPE), SCOPE, "left_semi")


def degenerate_factors(lines: DataFrame, divisors: DataFrame, readiness: DataFrame) -> DataFrame:
    """Eligible frontiers whose divisor is missing, null, zero or several rows."""
    frontiers = _ready(eligible_frontiers(lines).where("eligible"), readiness)
    return (_with_divisors(frontiers, divisors).where(F.col("status").isNotNull())
            .select(*SCOPE, "frontier", F.col("status").alias("factor_status"),
                    "divisor", "state_rows"))


def adjust(totals: DataFrame, divisors: DataFrame, readiness: DataFrame) -> DataFrame:
    """Totals of ready scopes with the total after division, ``consumption_or``.

    ``totals`` holds lines or groups of lines of one frontier each.  All hours of
    a frontier share one divisor, so dividing their total gives the total of the
    divided hours; a divisor of 0 gives ``over_zero``, and an unknown one NaN
    hours, which totals skip.  The window spans one frontier's rows in a month.
    """
    frontier = Window.partitionBy(*SCOPE, "frontier")
    marked = _ready(totals, readiness).withColumn("eligible", F.bool_or(_divides()).over(frontier))
    eligible, used, stn = F.col("eligible"), F.col("divisor_used"), F.col("consumption_stn")
    divisor_used = (F.when(F.col("status") == "missing", F.lit(0.0))
                    .otherwise(F.coalesce("divisor", F.lit(float("nan")))))
    return (_with_divisors(marked, divisors)
            .withColumn("divisor_used", F.when(eligible, divisor_used))
            .withColumns({
                "factor_status": F.when(eligible, F.coalesce("status", F.lit("ok"))),
                "consumption_or": (F.when(~eligible, stn)
                                   .when(F.isnan(used), F.lit(0.0))
                                   .when(used == 0, F.col("over_zero"))
                                   .otherwise(stn / used))}))


def adjusted_readings(lines: DataFrame, divisors: DataFrame, readiness: DataFrame) -> DataFrame:
    """Each reading row of a ready scope with divisor, status and both totals."""
    return adjust(lines, divisors, readiness).select(*ADJUSTED_COLUMNS)


def _totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines totalled per scope, frontier, flow and further keys, before any join."""
    return (lines.groupBy(*SCOPE, "frontier", "flow", *keys)
            .agg(F.count(F.lit(1)).alias("reading_rows"),
                 F.sum("consumption_stn").alias("consumption_stn"),
                 sum_skip_nan(F.col("over_zero")).alias("over_zero")))


def monthly_report(lines: DataFrame, divisors: DataFrame, readiness: DataFrame) -> DataFrame:
    """Monthly OR and STN totals per frontier and flow; null flows are dropped."""
    return (adjust(_totals(lines), divisors, readiness).where(F.col("flow").isNotNull())
            .select(*SCOPE, "frontier", "flow", "consumption_or", "consumption_stn"))


def daily_report(lines: DataFrame, divisors: DataFrame, readiness: DataFrame) -> DataFrame:
    """Daily OR totals per frontier, flow and reading date; null flows dropped."""
    return (adjust(_totals(lines, "reading_date"), divisors, readiness)
            .where(F.col("flow").isNotNull())
            .select(*SCOPE, "frontier", "flow", "reading_date", "consumption_or"))


def grid_operator_report(lines: DataFrame, divisors: DataFrame,
                         readiness: DataFrame) -> DataFrame:
    """Monthly OR and STN totals per grid operator and flow of every scope.

    Each reading row counts for the grid operator it names, so a frontier
    whose rows name several operators is split between them.  The totals are
    rolled up in two levels: first per operator, flow and frontier (the
    frontier's share, summed as the monthly report sums), then over those
    frontiers, skipping NaN shares.  Both levels combine map-side, so an
    operator holding a large share of all rows never lands whole in one task,
    and the frontier count needs no distinct aggregation.  Null flows are
    dropped as in the monthly report; a null operator is its own group.
    """
    shares = adjust(_totals(lines, "grid_operator"), divisors, readiness)
    return (shares.where(F.col("flow").isNotNull())
            .groupBy(*SCOPE, "grid_operator", "flow")
            .agg(F.count(F.lit(1)).alias("frontiers"),
                 F.sum("reading_rows").alias("reading_rows"),
                 sum_skip_nan(F.col("consumption_or")).alias("consumption_or"),
                 F.sum("consumption_stn").alias("consumption_stn")))


def daily_report_index(daily: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The published workbook's row index of each daily row.

    It numbers rows of a scope by (frontier, reading_date, flow) from 0.  A
    single window over a whole scope would put a large retailer's month in one
    task, so the index is built in two levels: a window over one row per
    frontier gives each frontier's offset, and a window within a frontier (at
    most one month of days times its flows) gives the position inside it.
    ``keep`` names report columns to carry along.
    """
    keys = SCOPE + ["frontier"]
    sizes = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*SCOPE).orderBy("frontier").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy(*keys).orderBy("reading_date", "flow")
    return (daily.withColumn("pos", F.row_number().over(inner))
            .join(offsets, keys)
            .select(*SCOPE, "frontier", "flow", "reading_date",
                    (F.col("offset") + F.col("pos") - 1).cast("bigint").alias("row_index"),
                    *keep))


def version_comparison(monthly: DataFrame) -> DataFrame:
    """Each later version's monthly totals next to version TxF's, with deltas.

    Base rows are repeated once per later version of their folder (a handful),
    then full-outer-joined on the report key.
    """
    is_base = F.col("version") == F.lit(BASE_VERSION)
    key = ["retailer", "period", "frontier", "flow"]
    later = monthly.where(~is_base)
    versions = later.select("retailer", "period", "version").distinct()
    base = (monthly.where(is_base)
            .select(*key, F.col("consumption_or").alias("base_or"),
                    F.col("consumption_stn").alias("base_stn"))
            .join(versions, ["retailer", "period"]))
    joined = later.join(base, key + ["version"], "full")
    return joined.select(
        "retailer", "period", "version", "frontier", "flow", "base_or", "base_stn",
        "consumption_or", "consumption_stn",
        (F.col("consumption_or") - F.col("base_or")).alias("delta_or"),
        (F.col("consumption_stn") - F.col("base_stn")).alias("delta_stn"))
