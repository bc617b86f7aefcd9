"""The file catalog: which files each retailer's month folder holds.

The listing (``meter_files``) records every observation of a path: files are
re-listed when the lister restarts and republished with a new modification
time.  The catalog keeps one row per path that parses, with its latest
observation, and numbers files within their folder by name.  Everything else
about a folder -- its families, versions, serial ranges, readiness for the
consumption reports -- is an aggregate of the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterdrop import FOLDER, SCOPE
from meterdrop.functions.names import file_name, name_parts, path_parts, reject_reason

CATALOG_COLUMNS = ["path", "retailer", "period", "file_name", "family", "serial", "version",
                   "size_bytes", "modified_at", "list_pos", "is_first"]
READINGS_FAMILY = "aenc"
FACTORS_FAMILY = "tfroc"


def latest_listing(listing: DataFrame) -> DataFrame:
    """One row per path: its observation with the latest listed_at.

    Ties go to the latest modified_at, then the largest size.  A single
    aggregate with map-side combine, so repeated listings cost little.
    """
    last = F.max(F.struct("listed_at", "modified_at", "size_bytes")).alias("last")
    return (listing.groupBy("path").agg(last)
            .select("path", "last.size_bytes", "last.modified_at", "last.listed_at"))


def file_catalog(listing: DataFrame) -> DataFrame:
    """The catalog of current files, one row per parsed path.

    list_pos is the 1-based rank of the file name within its folder (code-point
    order); is_first marks the lowest list_pos of each family and version in
    the folder.  Both windows partition by folder, which holds one month of one
    retailer's files, so each window group is bounded by a folder's size.
    """
    latest = latest_listing(listing)
    path = F.col("path")
    parsed = (latest.where(reject_reason(path).isNull())
              .withColumns(path_parts(path))
              .withColumns(name_parts(F.col("file_name"))))
    by_name = Window.partitionBy(*FOLDER).orderBy("file_name")
    ranked = parsed.withColumn("list_pos", F.row_number().over(by_name).cast("bigint"))
    group = Window.partitionBy(*FOLDER, "family", "version")
    return (ranked.withColumn("is_first", F.col("list_pos") == F.min("list_pos").over(group))
            .select(*CATALOG_COLUMNS))


def rejected_file_names(listing: DataFrame) -> DataFrame:
    """Every listed path that cannot be cataloged, with the first reason that applies."""
    path = F.col("path")
    return (listing.select("path").distinct()
            .select("path", file_name(path).alias("file_name"), reject_reason(path).alias("reason"))
            .where(F.col("reason").isNotNull()))


def period_discovery(catalog: DataFrame) -> DataFrame:
    """Each retailer's month folders that hold at least one cataloged file."""
    return catalog.groupBy(*FOLDER).agg(F.count(F.lit(1)).alias("files"))


def distinct_families(catalog: DataFrame) -> DataFrame:
    """Families of each folder with the position of their first-listed file."""
    return catalog.groupBy(*FOLDER, "family").agg(F.min("list_pos").alias("first_pos"))


def family_versions(catalog: DataFrame) -> DataFrame:
    """Versions of each family in each folder, with file count and first position."""
    return (catalog.groupBy(*FOLDER, "family", "version")
            .agg(F.count(F.lit(1)).alias("files"), F.min("list_pos").alias("first_pos")))


def select_files(catalog: DataFrame, family: str, version: str | None) -> DataFrame:
    """Catalog rows of one family and, when given, one version (exact match)."""
    cond = F.col("family") == F.lit(family)
    if version is not None:
        cond = cond & (F.col("version") == F.lit(version))
    return catalog.where(cond).select("path", "retailer", "period", "serial", "version",
                                      "list_pos", "is_first")


def folder_summary(catalog: DataFrame) -> DataFrame:
    """First and last listed serial of every family and version of each folder.

    The range shows listing order, not the minimum and maximum, and hides gaps.
    """
    first = F.min_by("serial", "list_pos")
    last = F.max_by("serial", "list_pos")
    return (catalog.groupBy(*FOLDER, "family", "version")
            .agg(F.concat_ws(" - ", first, last).alias("serial_range")))


def family_summary(catalog: DataFrame, family: str | None) -> DataFrame:
    """folder_summary for one family (exact match), or every family when None."""
    if family is not None:
        catalog = catalog.where(F.col("family") == F.lit(family))
    return folder_summary(catalog)


def check_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Whether each request's folder, family and version exist in the catalog.

    reason is the first failure: unknown_folder, unknown_family, then
    unknown_version (looked up within the family when one is named).  The
    catalog side is reduced to distinct keys before joining, so the joins are
    many-to-one against small tables.
    """
    def keys(cols: list[str], flag: str) -> DataFrame:
        return catalog.select(*cols).distinct().withColumn(flag, F.lit(True))

    joined = (requests.select("request_id", *FOLDER, "family", "version")
              .join(keys(FOLDER, "has_folder"), FOLDER, "left")
              .join(keys(FOLDER + ["family"], "has_family"), FOLDER + ["family"], "left")
              .join(keys(FOLDER + ["version"], "has_version"), FOLDER + ["version"], "left")
              .join(keys(FOLDER + ["family", "version"], "has_family_version"),
                    FOLDER + ["family", "version"], "left"))
    version_known = F.when(F.col("family").isNull(), F.col("has_version").isNotNull()) \
        .otherwise(F.col("has_family_version").isNotNull())
    reason = (F.when(F.col("has_folder").isNull(), F.lit("unknown_folder"))
              .when(F.col("family").isNotNull() & F.col("has_family").isNull(),
                    F.lit("unknown_family"))
              .when(F.col("version").isNotNull() & ~version_known, F.lit("unknown_version")))
    return joined.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """The request rows that check_requests finds valid."""
    ok = check_requests(requests, catalog).where("valid").select("request_id")
    return requests.join(ok, "request_id", "left_semi")


def scope_readiness(catalog: DataFrame) -> DataFrame:
    """Per scope with reading or factor files: whether both kinds are present.

    Consumption can only be computed for a ready scope; the others are
    skipped and reported.
    """
    fam = F.col("family")
    return (catalog.where(fam.isin(READINGS_FAMILY, FACTORS_FAMILY))
            .groupBy(*SCOPE)
            .agg(F.count_if(fam == READINGS_FAMILY).cast("bigint").alias("aenc_files"),
                 F.count_if(fam == FACTORS_FAMILY).cast("bigint").alias("tfroc_files"))
            .withColumn("ready", (F.col("aenc_files") > 0) & (F.col("tfroc_files") > 0)))
