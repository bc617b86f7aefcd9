"""One function per report, each taking (spark, folder of the drop tables).

These are the entry points a scheduler calls.  Parameters that a user would
choose (a family, a version, a cut-off time) have the defaults documented on
each function and can be passed as keywords.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop import SCOPE
from meterdrop.operators import catalog as cat
from meterdrop.operators import consolidation as cons
from meterdrop.operators import consumption as con
from meterdrop.operators import factors as fac
from meterdrop.operators import history as hist
from meterdrop.operators import readings as rd
from meterdrop.operators import requests as req
from meterdrop.plans import refresh
from meterdrop.plans.drop import Drop
from meterdrop.plans.request_run import answer_requests
from meterdrop.session import work_dir

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Current files of every folder: parsed name parts, size, listing order."""
    return Drop(spark, folder).catalog


def rejected_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Listed paths whose folder or name cannot be cataloged, with the reason."""
    return cat.rejected_file_names(Drop(spark, folder).input("meter_files"))


def period_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Each retailer's month folders holding at least one cataloged file."""
    return cat.period_discovery(Drop(spark, folder).catalog)


def distinct_families(spark: SparkSession, folder: str) -> DataFrame:
    """Families of each folder in first-listed order."""
    return cat.distinct_families(Drop(spark, folder).catalog)


def family_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each family in each folder."""
    return cat.family_versions(Drop(spark, folder).catalog)


def select_files(spark: SparkSession, folder: str, family: str = "tfroc",
                 version: str | None = "TxR") -> DataFrame:
    """Cataloged files of one family and, unless None, one version."""
    return cat.select_files(Drop(spark, folder).catalog, family, version)


def folder_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First and last listed serial of every family and version per folder."""
    return cat.folder_summary(Drop(spark, folder).catalog)


def family_summary(spark: SparkSession, folder: str, family: str | None = "aenc") -> DataFrame:
    """folder_summary for one family (None: every family)."""
    return cat.family_summary(Drop(spark, folder).catalog, family)


def check_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each report request names an existing folder, family and version."""
    drop = Drop(spark, folder)
    return cat.check_requests(drop.input("report_requests"), drop.catalog)


def scope_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each scope has both reading and factor files."""
    return Drop(spark, folder).readiness


def dated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, parsed and dated hourly reading rows."""
    return Drop(spark, folder).dated


def reading_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined reading rows with the reason."""
    return Drop(spark, folder).reading_rejects


def factor_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Validated loss-factor snapshot rows with file order."""
    return Drop(spark, folder).snapshots


def factor_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined snapshot rows with the reason."""
    return Drop(spark, folder).factor_rejects


def factor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each frontier's final loss-factor state per scope."""
    return Drop(spark, folder).state


def factor_state_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The loss-factor state after each snapshot file."""
    return fac.factor_state_by_snapshot(Drop(spark, folder).snapshots)


def factor_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each later snapshot changes or adds."""
    return fac.factor_changes(Drop(spark, folder).snapshots)


def factor_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each frontier's sequence of loss factors over the month, for auditing its divisor."""
    return fac.factor_change_log(fac.factor_state_by_snapshot(Drop(spark, folder).snapshots))


def factor_divisors(spark: SparkSession, folder: str) -> DataFrame:
    """Each frontier's divisor: the sum of its final factor rows."""
    return Drop(spark, folder).divisors


def code_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Frontiers whose final state spells the code in several ways."""
    return fac.code_case_variants(Drop(spark, folder).state)


def reading_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing days and hours of each frontier's month, which reports count as zero."""
    drop = Drop(spark, folder)
    return rd.reading_completeness(drop.lines, drop.catalog)


def eligible_frontiers(spark: SparkSession, folder: str) -> DataFrame:
    """Which frontiers have their readings divided by the loss factor."""
    return con.eligible_frontiers(Drop(spark, folder).lines)


def degenerate_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible frontiers with a missing, null, zero or multi-row divisor."""
    drop = Drop(spark, folder)
    return con.degenerate_factors(drop.lines, drop.divisors, drop.readiness)


def adjusted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Reading rows with divisor, status and totals before and after adjustment."""
    drop = Drop(spark, folder)
    return con.adjusted_readings(drop.lines, drop.divisors, drop.readiness)


def monthly_consumption_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loss-adjusted monthly consumption per frontier and flow of every scope."""
    return Drop(spark, folder).monthly


def daily_consumption_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loss-adjusted daily consumption per frontier, flow and date."""
    return Drop(spark, folder).daily


def daily_report_index(spark: SparkSession, folder: str) -> DataFrame:
    """The published workbook's row index of each daily report row."""
    drop = Drop(spark, folder)
    return con.daily_report_index(drop.staged(drop.daily, "daily-report"))


def grid_operator_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Loss-adjusted monthly consumption per grid operator and flow of every scope."""
    drop = Drop(spark, folder)
    return con.grid_operator_report(drop.lines, drop.divisors, drop.readiness)


def version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Later versions' monthly totals against version TxF."""
    drop = Drop(spark, folder)
    return con.version_comparison(drop.staged(drop.monthly, "monthly-report"))


def requested_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly report rows for each valid consumption request."""
    drop = Drop(spark, folder)
    return req.requested_reports(drop.input("report_requests"), drop.catalog, drop.monthly)


def requested_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Folder summaries for each valid request without a family."""
    drop = Drop(spark, folder)
    return req.requested_summaries(drop.input("report_requests"), drop.catalog,
                                   cat.folder_summary(drop.catalog))


def catalog_as_of(spark: SparkSession, folder: str,
                  moment: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The catalog as it stood at ``moment`` (default 2024-07-01)."""
    return hist.catalog_as_of(Drop(spark, folder).input("meter_files"), moment)


def scopes_to_refresh(spark: SparkSession, folder: str,
                      moment: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Scopes whose reading or factor files arrived or changed after ``moment``."""
    return hist.scopes_to_refresh(Drop(spark, folder).input("meter_files"), moment)


def republished_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths published more than once with a new modification time."""
    return hist.republished_files(Drop(spark, folder).input("meter_files"))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files with parsed lines delivered more than once."""
    drop = Drop(spark, folder)
    return hist.redelivered_files(drop.input("reading_rows"), drop.input("factor_rows"))


def report_partition_merge(spark: SparkSession, folder: str,
                           moment: dt.datetime = DEFAULT_CUTOFF,
                           table: str | None = None) -> DataFrame:
    """Build the monthly report as of ``moment``, then replace the changed scopes.

    The table is written under ``table`` (default: a new folder under the
    session's checkpoint root) and returned as read back after the merge.
    """
    table = table or work_dir(spark, "monthly-report")
    refresh.build_report_as_of(spark, folder, moment, table)
    refresh.refresh_changed_scopes(spark, folder, moment, table)
    return refresh.read_report(spark, table)


def delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of every cataloged text file, in the file's own layout."""
    return cons.delimited_scan(Drop(spark, folder).texts)


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header columns of every cataloged text file with content."""
    return Drop(spark, folder).headers


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts per family and version."""
    drop = Drop(spark, folder)
    return cons.header_variants(drop.headers, drop.catalog)


def consolidated_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column list of each consolidated table."""
    return Drop(spark, folder).table_schema


def consolidate_all_families(spark: SparkSession, folder: str) -> DataFrame:
    """Every family and version of every folder stacked into its own table."""
    return Drop(spark, folder).consolidated


def consolidate_family(spark: SparkSession, folder: str, family: str = "cgmora",
                       version: str = "TxF") -> DataFrame:
    """One family and version of each folder stacked into one table."""
    drop = Drop(spark, folder)
    wanted = (F.col("family") == F.lit(family)) & (F.col("version") == F.lit(version))
    texts = drop.texts.where(wanted)
    cells = cons.consolidate(texts, cons.consolidated_schema(cons.file_headers(texts), texts))
    return cells.select("retailer", "period", "path", "list_pos", "row_index", "column_pos",
                        "column_name", "value")


def consolidated_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """A type per column of each consolidated table, from its values."""
    return cons.column_types(Drop(spark, folder).consolidated)


def requested_consolidations(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated cells for each valid request for a non-reading family."""
    drop = Drop(spark, folder)
    return req.requested_consolidations(drop.input("report_requests"), drop.catalog,
                                        drop.consolidated)


def request_run(spark: SparkSession, folder: str) -> DataFrame:
    """Answer all requests, and give the ledger of their outcomes."""
    with Drop(spark, folder) as drop:
        paths = answer_requests(drop, work_dir(spark, "request-run"))
    return spark.read.parquet(paths.request_ledger)
