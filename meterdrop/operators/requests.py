"""Answering users' requests: the batch replacement of the interactive menu.

A request names a retailer, a month folder and optionally a family and a
version.  Valid requests for family ``aenc`` get the monthly consumption
report, requests without a family get the folder summary, and requests for
another family get its consolidated table.  Invalid requests are reported by
check_requests and simply get no rows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdrop import FOLDER
from meterdrop.operators.catalog import READINGS_FAMILY, valid_requests


def answer(requests: DataFrame, result: DataFrame, keys: list[str]) -> DataFrame:
    """Join requests to result rows on ``keys``, matching the version when given.

    Requests naming a version join on it as an extra equality key; those
    without one join on ``keys`` alone.  Both are equi-joins, many result rows
    to few requests.
    """
    req = requests.select("request_id", *keys, F.col("version").alias("req_version"))
    with_version = (req.where(F.col("req_version").isNotNull())
                    .join(result, [*keys], "inner")
                    .where(F.col("version") == F.col("req_version")))
    any_version = req.where(F.col("req_version").isNull()).join(result, keys, "inner")
    return with_version.unionByName(any_version).drop("req_version")


def requested_reports(requests: DataFrame, catalog: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly report rows of each valid consumption request, tagged with its id."""
    asked = valid_requests(requests, catalog).where(F.col("family") == READINGS_FAMILY)
    rows = answer(asked, monthly, FOLDER)
    return rows.select("request_id", "retailer", "period", "version", "frontier", "flow",
                       "consumption_or", "consumption_stn")


def requested_summaries(requests: DataFrame, catalog: DataFrame, summary: DataFrame) -> DataFrame:
    """Folder summary rows of each valid request without a family."""
    asked = valid_requests(requests, catalog).where(F.col("family").isNull())
    rows = answer(asked, summary, FOLDER)
    return rows.select("request_id", "retailer", "period", "family", "version", "serial_range")


def requested_consolidations(requests: DataFrame, catalog: DataFrame,
                             cells: DataFrame) -> DataFrame:
    """Consolidated cells of each valid request for a family other than aenc."""
    asked = (valid_requests(requests, catalog)
             .where(F.col("family").isNotNull() & (F.col("family") != READINGS_FAMILY)))
    rows = answer(asked, cells, FOLDER + ["family"])
    return rows.select("request_id", "retailer", "period", "family", "version", "path",
                       "row_index", "column_pos", "column_name", "value")
