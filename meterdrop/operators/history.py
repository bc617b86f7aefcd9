"""The listing over time: past catalogs, republications and redeliveries.

The listing keeps every observation of a path, so the catalog as it stood at
any moment, the files that changed after it, and the scopes whose reports are
stale can all be derived from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdrop import SCOPE
from meterdrop.operators.catalog import FACTORS_FAMILY, READINGS_FAMILY, file_catalog


def listing_as_of(listing: DataFrame, moment: dt.datetime) -> DataFrame:
    """The listing rows seen by ``moment`` (listed_at <= moment)."""
    return listing.where(F.col("listed_at") <= F.lit(moment.isoformat(" ")).cast("timestamp_ntz"))


def catalog_as_of(listing: DataFrame, moment: dt.datetime) -> DataFrame:
    """The file catalog computed from the listings seen by ``moment``."""
    return file_catalog(listing_as_of(listing, moment))


def republished_files(listing: DataFrame) -> DataFrame:
    """Paths published with two or more distinct modification times."""
    latest = F.max(F.struct("listed_at", "modified_at", "size_bytes"))
    return (listing.groupBy("path")
            .agg(F.count_distinct("modified_at").alias("publications"),
                 F.min("modified_at").alias("first_modified_at"),
                 F.max("modified_at").alias("last_modified_at"),
                 latest.size_bytes.alias("last_size_bytes"))
            .where(F.col("publications") >= 2))


def changed_paths(listing: DataFrame, moment: dt.datetime) -> DataFrame:
    """Paths with a publication (modified_at) first seen after ``moment``.

    Re-listings of an already seen modification time do not count.  One
    aggregate per (path, modified_at), then one per path.
    """
    cut = F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
    pubs = (listing.groupBy("path", "modified_at")
            .agg(F.bool_or(F.col("listed_at") <= cut).alias("seen_before"),
                 F.bool_or(F.col("listed_at") > cut).alias("seen_after")))
    return (pubs.where(F.col("seen_after") & ~F.col("seen_before"))
            .select("path").distinct())


def scopes_to_refresh(listing: DataFrame, moment: dt.datetime) -> DataFrame:
    """Scopes with reading or factor files that arrived or changed after ``moment``."""
    catalog = file_catalog(listing).where(F.col("family").isin(READINGS_FAMILY, FACTORS_FAMILY))
    return (catalog.join(changed_paths(listing, moment), "path", "left_semi")
            .groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("changed_files")))


def redelivered_files(reading_rows: DataFrame, factor_rows: DataFrame) -> DataFrame:
    """Files some of whose parsed lines were delivered more than once."""
    def per_path(rows: DataFrame, name: str) -> DataFrame:
        lines = rows.groupBy("path", "source_row").agg(F.count(F.lit(1)).alias("n"))
        return (lines.groupBy("path")
                .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("rows") > F.col("distinct_rows"))
                .select(F.lit(name).alias("source_table"), "path", "rows",
                        (F.col("rows") - F.col("distinct_rows")).alias("extra_rows")))
    return per_path(reading_rows, "reading_rows").unionByName(per_path(factor_rows, "factor_rows"))
