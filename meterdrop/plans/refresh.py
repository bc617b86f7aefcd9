"""Keeping the monthly report current by rebuilding only the scopes that changed.

The report table is partitioned by scope.  After a cut-off, the scopes whose
reading or factor files arrived or were republished are recomputed from all
inputs and written with dynamic partition overwrite, which replaces those
scopes' partitions and inserts new ones while leaving the others untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterdrop import SCOPE
from meterdrop.operators.history import listing_as_of, scopes_to_refresh
from meterdrop.plans.drop import Drop
from meterdrop.plans.jobs import MONTHLY_SCHEMA
from meterdrop.sinks.tables import read_partitioned, write_partitioned


def build_report_as_of(spark: SparkSession, folder: str, moment: dt.datetime,
                       table: str) -> None:
    """Write the monthly report as it stood with the files listed by ``moment``."""
    listing = Drop(spark, folder).input("meter_files")
    with Drop(spark, folder, listing=listing_as_of(listing, moment)) as past:
        write_partitioned(past.monthly, table, SCOPE)


def refresh_changed_scopes(spark: SparkSession, folder: str, moment: dt.datetime,
                           table: str) -> DataFrame:
    """Recompute the scopes changed after ``moment`` and replace their partitions.

    Returns the refreshed scopes.  A scope's partition is replaced as a whole,
    so rows the scope no longer has disappear with it.
    """
    with Drop(spark, folder) as drop:
        scopes = scopes_to_refresh(drop.input("meter_files"), moment)
        fresh = drop.monthly.join(scopes.select(*SCOPE), SCOPE, "left_semi")
        write_partitioned(fresh, table, SCOPE, touched=scopes)
    return scopes


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The monthly report table as a DataFrame with its declared types."""
    return read_partitioned(spark, table, MONTHLY_SCHEMA, SCOPE)
