"""Answering every user request in one run, with a ledger of the outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdrop import FOLDER
from meterdrop.operators import catalog as cat
from meterdrop.operators import requests as req
from meterdrop.plans.drop import Drop
from meterdrop.plans.family_tables import read_family, write_family_tables
from meterdrop.plans.jobs import ReportPaths
from meterdrop.sinks.tables import write_partitioned
from meterdrop.streaming.store import Store


def request_kind() -> F.Column:
    """summary without a family, consumption for reading files, else consolidation."""
    return (F.when(F.col("family").isNull(), F.lit("summary"))
            .when(F.col("family") == cat.READINGS_FAMILY, F.lit("consumption"))
            .otherwise(F.lit("consolidation")))


def skipped_versions(consumption: DataFrame, readiness: DataFrame) -> DataFrame:
    """request_id and the versions asked for that lack reading or factor files, in order."""
    unready = readiness.where("not ready").select(*FOLDER, F.col("version").alias("lacking"))
    asked = F.col("version").isNull() | (F.col("version") == F.col("lacking"))
    return (consumption.join(unready, FOLDER).where(asked).groupBy("request_id")
            .agg(F.sort_array(F.collect_set("lacking")).alias("skipped_versions")))


def answer_requests(drop: Drop, out_root: str) -> ReportPaths:
    """Write the answer of every valid request, and request_ledger with one row per request.

    Answers are partitions by request_id: of requested_summaries, of requested_reports, or
    of ``requested_tables/<number>``, one dataset per family asked for.  The ledger holds
    kind, reason (null when valid), result_rows (counted in what was written) and
    skipped_versions.  An invalid request has no answer and stops no other.
    """
    paths = ReportPaths(out_root)
    requests = drop.input("report_requests").withColumn("kind", request_kind())
    checked = drop.staged(cat.check_requests(requests, drop.catalog), "checked-requests")
    valid = requests.join(checked.where("valid").select("request_id"), "request_id", "left_semi")
    drop.keep_line_totals()
    answers = {
        paths.requested_summaries: (valid.where("kind = 'summary'"), req.requested_summaries(
            requests, drop.catalog, cat.folder_summary(drop.catalog))),
        paths.requested_reports: (valid.where("kind = 'consumption'"), req.requested_reports(
            requests, drop.catalog, drop.monthly))}
    asked = valid.where("kind = 'consolidation'")
    tables = write_family_tables(drop, out_root)
    # Families are few: their names head the folders of a drop.
    families = sorted(r.family for r in asked.join(
        drop.spark.read.parquet(tables.table_account), [*FOLDER, "family"], "left_semi")
        .select("family").distinct().collect())
    for number, family in enumerate(families):
        of_family = asked.where(F.col("family") == family)
        answers[f"{paths.requested_tables}/{number}"] = of_family, req.answer(
            of_family, read_family(drop.spark, tables, family), FOLDER)
    counts = []
    for path, (asking, rows) in answers.items():
        # Valid requests without rows leave a marker, and so do answers of an earlier run
        # that this one does not repeat.
        earlier = Store(drop.spark, path, rows.schema, ["request_id"]).read().join(
            requests, "request_id", "left_semi")
        touched = asking.select("request_id").union(earlier.select("request_id"))
        write_partitioned(rows, path, ["request_id"], touched=drop.staged(touched, "answered"))
        stored = drop.spark.read.schema(rows.schema).parquet(path).where(F.col("retailer").isNotNull())
        counts.append(stored.groupBy("request_id").agg(F.count("*").alias("rows")))
    totals = reduce(DataFrame.unionByName, counts).groupBy("request_id").agg(
        F.sum("rows").alias("result_rows"))
    ledger = (requests.join(checked.select("request_id", "reason"), "request_id")
              .join(totals, "request_id", "left")
              .join(skipped_versions(valid.where("kind = 'consumption'"), drop.readiness), "request_id",
                    "left"))
    ledger.select(
        "request_id", "kind", "reason", F.coalesce("result_rows", F.lit(0)).cast("long").alias("result_rows"),
        F.coalesce("skipped_versions", F.array().cast("array<string>")).alias("skipped_versions")
    ).write.mode("overwrite").parquet(paths.request_ledger)
    return paths
