"""Loading a drop of real files: every file is read once or refused, and accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop import SCOPE
from meterdrop.operators import readings as rd
from meterdrop.operators.catalog import FACTORS_FAMILY
from meterdrop.operators.quarantine import refused_files
from meterdrop.plans.drop import Drop
from meterdrop.plans.jobs import ReportPaths, quarantine
from meterdrop.sinks.tables import write_partitioned
from meterdrop.sources import drop_files as files

# The columns that the reports cannot do without.
REQUIRED_FACTORS = files.FACTOR_HEADER[:5]


def drop_from_files(spark: SparkSession, root: str) -> Drop:
    """A Drop read from the files below ``root``.

    Reading and factor files are read by the names in their headers.  A file that is
    empty, lacks a column or has no valid date stays in the catalog without lines.
    """
    drop = Drop(spark)
    drop.provide("meter_files", drop.staged(files.list_drop(spark, root), "listing"))
    catalog = drop.catalog
    dated = rd.reading_files(catalog).where("reading_date is not null")
    factors = catalog.where(F.col("family") == FACTORS_FAMILY)
    for name, wanted, columns, required in (
            ("reading_rows", dated, files.READING_COLUMNS, files.READING_HEADER),
            ("factor_rows", factors, files.FACTOR_COLUMNS, REQUIRED_FACTORS)):
        loaded = drop.staged(files.load_files(wanted, root, columns, required), name)
        lines = loaded.where("source_row > 0").drop("status", "detail")
        drop.provide(name, lines)
        drop.provide(f"{name}_files", loaded.where("source_row = 0").select("path", "status", "detail"))
    return drop


def file_account(drop: Drop) -> DataFrame:
    """path, status, detail, accepted_rows and rejected_rows of every reading and factor file.

    status is the first that applies: empty, bad_date, missing_column, loaded.
    """
    read = drop.input("reading_rows_files").unionByName(drop.input("factor_rows_files"))
    undated = rd.reading_files(drop.catalog).where("reading_date is null").select(
        "path", F.when(F.col("size_bytes") == 0, "empty").otherwise("bad_date").alias("status"),
        F.lit(None).cast("string").alias("detail"))
    lines = drop.line_totals.select("path", "reason").unionByName(
        drop.classified_factors.select("path", "reason")).groupBy("path").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"), F.count("reason").alias("rejected"))
    return read.unionByName(undated).join(lines, "path", "left").select(
        "path", "status", "detail", *(F.coalesce(c, F.lit(0)).cast("long").alias(f"{c}_rows")
                                      for c in ("accepted", "rejected")))


def run_file_load(spark: SparkSession, root: str, out_root: str) -> ReportPaths:
    """Load the files below ``root`` and write the monthly report and what was refused.

    Writes monthly_consumption (by scope), file_account (one row per reading or factor
    file) and rejected_inputs (names, files, lines and scopes with their reasons).
    """
    paths = ReportPaths(out_root)
    with drop_from_files(spark, root) as drop:
        drop.keep_line_totals()
        account = drop.staged(file_account(drop), "file-account")
        account.write.mode("overwrite").parquet(paths.file_account)
        refused = refused_files(account.where("status = 'missing_column'"), drop.catalog)
        quarantine(drop).unionByName(refused).write.mode("overwrite").parquet(paths.rejected_inputs)
        write_partitioned(drop.monthly, paths.monthly_consumption, SCOPE,
                          touched=drop.readiness.select(*SCOPE))
    return paths
