"""The streaming jobs: catalog, readings ingest, daily consumption,
consolidation, factor-state upkeep and the full drop refresh.

Every job is ``start_*(stream, ..., root)`` returning the running query.
Stored tables live under ``root``; the stream checkpoint under
``root/_checkpoints``.  Each micro-batch:

1. merges its rows into a stored input table, skipping rows already stored
   (so redelivered rows and replayed batches count once);
2. finds the folders or scopes whose stored inputs changed;
3. recomputes those from the stored inputs with the batch operators and
   replaces their partitions in the output tables.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from meterdrop import FOLDER, SCOPE
from meterdrop.operators import catalog as cat
from meterdrop.operators import consolidation as cons
from meterdrop.operators import consumption as con
from meterdrop.operators import factors as fac
from meterdrop.operators import readings as rd
from meterdrop.operators.catalog import FACTORS_FAMILY, READINGS_FAMILY
from meterdrop.plans.drop import Drop
from meterdrop.plans.jobs import quarantine
from meterdrop.session import checkpoint_root
from meterdrop.streaming.sources import LISTING_SCHEMA
from meterdrop.streaming.store import Store, checkpointed, folder_of

TEXT_TABLE = ["family", "retailer", "period", "version"]
REPORT_TOTALS = ["consumption_stn", "over_zero"]


def _schema(df: DataFrame, extra: list[str] = ()):
    return df.select(*df.columns, *extra).schema


TRIGGER = {"availableNow": True}
"""Process what is available, then stop; a service would pass processingTime."""


def _start(stream: DataFrame, handler, root: str, name: str,
           trigger: dict | None = None) -> StreamingQuery:
    spark = stream.sparkSession
    checkpoint_root(spark)
    return (stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpointed(spark, root, name))
            .trigger(**(trigger or TRIGGER)).start())


class ListingStore:
    """Every listing row seen so far, partitioned by folder.

    A batch is first staged: its rows not stored yet, the publications
    (path, modified_at) it is the first to show, and the full listing of the
    folders it touches.  The caller writes its outputs from those, then
    commits the rows.  A batch replayed after a failure before the commit is
    staged again identically; after the commit, its outputs are complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType(LISTING_SCHEMA.fields + [StructField("folder", StringType())])
        self.store = Store(spark, f"{root}/listing", schema, ["folder"])

    def stage(self, batch: DataFrame) -> "StagedListing":
        key = ["path", "modified_at", "listed_at", "size_bytes"]
        rows = (batch.select(*LISTING_SCHEMA.fieldNames())
                .withColumn("folder", folder_of(F.col("path"))).dropDuplicates(key))
        stored = self.store.rows_of(rows.select("folder"))
        new_rows = rows.join(stored.select(*key), key, "left_anti").checkpoint(eager=True)
        new_pubs = (new_rows.select("path", "modified_at", "folder").distinct()
                    .join(stored.select("path", "modified_at"), ["path", "modified_at"],
                          "left_anti")
                    .checkpoint(eager=True))
        folders = new_rows.select("folder").distinct()
        listing = (self.store.rows_of(folders).unionByName(new_rows)
                   .drop("folder").checkpoint(eager=True))
        return StagedListing(self.store, new_rows, new_pubs, listing)


class StagedListing:
    def __init__(self, store: Store, new_rows: DataFrame, new_pubs: DataFrame,
                 listing: DataFrame):
        self.store = store
        self.new_rows = new_rows
        self.new_publications = new_pubs
        self.listing = listing

    def commit(self) -> None:
        if not self.new_rows.isEmpty():
            self.store.append_new(self.new_rows, ["path", "modified_at", "listed_at", "size_bytes"])


def _catalog_tables(spark: SparkSession, root: str, listing: DataFrame):
    catalog = cat.file_catalog(listing).withColumn("folder", folder_of(F.col("path")))
    rejected = cat.rejected_file_names(listing).withColumn("folder", folder_of(F.col("path")))
    return (Store(spark, f"{root}/catalog", _schema(catalog), ["folder"]), catalog,
            Store(spark, f"{root}/rejected_file_names", _schema(rejected), ["folder"]), rejected)


def start_catalog(listing_stream: DataFrame, root: str) -> StreamingQuery:
    """Keep the file catalog and the rejected names current from a listing stream."""
    spark = listing_stream.sparkSession
    log = ListingStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = log.stage(batch)
        cat_store, catalog, rej_store, rejected = _catalog_tables(spark, root, staged.listing)
        cat_store.replace(catalog)
        rej_store.replace(rejected)
        staged.commit()

    return _start(listing_stream, handle, root, "catalog")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The streamed catalog as stored."""
    empty = spark.createDataFrame([], LISTING_SCHEMA)
    _, catalog, _, _ = _catalog_tables(spark, root, empty)
    return Store(spark, f"{root}/catalog", _schema(catalog), ["folder"]).read().drop("folder")


def read_rejected_names(spark: SparkSession, root: str) -> DataFrame:
    empty = spark.createDataFrame([], LISTING_SCHEMA)
    _, _, _, rejected = _catalog_tables(spark, root, empty)
    return (Store(spark, f"{root}/rejected_file_names", _schema(rejected), ["folder"])
            .read().drop("folder"))


def _readings_stores(spark: SparkSession, root: str, catalog: DataFrame, totals: list[str] = ()):
    """The stores of accepted lines, with those ``totals`` of their hours, and of rejected lines."""
    empty_rows = spark.createDataFrame([], _reading_rows_schema())
    dated = rd.classified_readings(empty_rows, catalog).select(*rd.DATED_COLUMNS, *totals)
    rejects = rd.reading_rejects(empty_rows, catalog).join(
        catalog.select("path", *FOLDER), "path")
    return (Store(spark, f"{root}/dated_readings", dated.schema, FOLDER),
            Store(spark, f"{root}/reading_rejects", rejects.schema, FOLDER))


def _reading_rows_schema():
    from meterdrop.streaming.sources import READING_ROWS_SCHEMA
    return READING_ROWS_SCHEMA


def _undated_files(spark: SparkSession, root: str, catalog: DataFrame) -> tuple[Store, DataFrame]:
    """The store of refused reading files, and the catalog's files without a valid date."""
    files = rd.reading_files(catalog).where(F.col("reading_date").isNull()).select(
        "path", *FOLDER, F.lit("bad_date").alias("reason"))
    return Store(spark, f"{root}/rejected_files", files.schema, FOLDER), files


def _ingest_readings(spark: SparkSession, root: str, catalog: DataFrame, rows: DataFrame,
                     totals: list[str] = ()) -> None:
    """Store the accepted and the rejected reading rows that are not stored yet.

    Each line is parsed once, and both tables take their rows from the stored result.
    ``totals`` names the totals of ``readings.hour_totals`` to store with accepted lines.
    """
    key = ["path", "source_row"]
    stores = dict(zip(("in_dated", "in_rejects"), _readings_stores(spark, root, catalog, totals)))
    paths = rows.select("path").distinct().checkpoint(eager=True)
    folders = catalog.join(paths, "path", "left_semi").select(*FOLDER)
    lines = rd.classified_readings(rows, catalog).select(
        *rd.DATED_COLUMNS, *totals, "reason", "bad_column")
    for flag, store in stores.items():
        lines = lines.join(store.rows_of(folders).select(*key, F.lit(True).alias(flag)), key, "left")
    known = F.when(F.col("reason").isNull(), F.col("in_dated")).otherwise(F.col("in_rejects"))
    with Drop(spark) as work:
        fresh = work.staged(lines.where(known.isNull()).drop(*stores), "new-readings")
        stores["in_dated"].append(rd.accepted(fresh))
        stores["in_rejects"].append(fresh.where(F.col("reason").isNotNull()))
    file_store, undated = _undated_files(spark, root, catalog)
    file_store.append_new(undated.join(paths, "path", "left_semi"), ["path"])


def start_readings_ingest(readings_stream: DataFrame, catalog: DataFrame,
                          root: str) -> StreamingQuery:
    """Ingest reading rows into the dated readings table, exactly once.

    Rows redelivered in later batches are recognized by (path, source_row)
    against the stored table; rejects go to a quarantine table, and files without a
    valid date to another.
    """
    spark = readings_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        _ingest_readings(spark, root, catalog, batch)

    return _start(readings_stream, handle, root, "readings")


def read_dated(spark: SparkSession, root: str, catalog: DataFrame) -> DataFrame:
    return _readings_stores(spark, root, catalog)[0].read()


def read_reading_rejects(spark: SparkSession, root: str, catalog: DataFrame) -> DataFrame:
    return _readings_stores(spark, root, catalog)[1].read()


def read_rejected_files(spark: SparkSession, root: str, catalog: DataFrame) -> DataFrame:
    return _undated_files(spark, root, catalog)[0].read()


def _snapshot_store(spark: SparkSession, root: str, catalog: DataFrame) -> Store:
    from meterdrop.streaming.sources import FACTOR_ROWS_SCHEMA
    empty = spark.createDataFrame([], FACTOR_ROWS_SCHEMA)
    return Store(spark, f"{root}/factor_snapshots", fac.factor_snapshots(empty, catalog).schema,
                 FOLDER)


def _report_stores(spark: SparkSession, root: str):
    from meterdrop.plans.jobs import DAILY_SCHEMA, MONTHLY_SCHEMA
    return (Store(spark, f"{root}/monthly_consumption", MONTHLY_SCHEMA, SCOPE),
            Store(spark, f"{root}/daily_consumption", DAILY_SCHEMA, SCOPE))


def tag_streams(readings_stream: DataFrame, factors_stream: DataFrame) -> DataFrame:
    """One stream of both inputs: reading lines and factor lines, tagged."""
    r = readings_stream.select(F.lit("reading").alias("kind"),
                               F.struct(*readings_stream.columns).alias("reading"))
    f = factors_stream.select(F.lit("factor").alias("kind"),
                              F.struct(*factors_stream.columns).alias("factor"))
    return r.unionByName(f, allowMissingColumns=True)


def start_daily_consumption(readings_stream: DataFrame, factors_stream: DataFrame,
                            catalog: DataFrame, root: str) -> StreamingQuery:
    """Keep the daily report current while readings and snapshots stream in.

    A new reading row or snapshot row can change every day of its scope
    (eligibility and the final factor state hold for the month), so each
    batch recomputes its touched scopes from the stored inputs.  It needs only the
    totals of a line, which are stored with the line, so the hours of earlier
    batches are not read again.
    """
    spark = readings_stream.sparkSession
    readiness = cat.scope_readiness(catalog)
    stream = tag_streams(readings_stream, factors_stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = batch.where(F.col("kind") == "reading").select("reading.*")
        factors = batch.where(F.col("kind") == "factor").select("factor.*")
        _ingest_readings(spark, root, catalog, readings, REPORT_TOTALS)
        snap_store = _snapshot_store(spark, root, catalog)
        snap_store.append_new(fac.factor_snapshots(factors, catalog), ["path", "source_row"])
        files = catalog.select("path", *SCOPE)
        touched = (readings.select("path").unionByName(factors.select("path")).distinct()
                   .join(files, "path").select(*SCOPE).distinct().checkpoint(eager=True))
        dated = _readings_stores(spark, root, catalog, REPORT_TOTALS)[0] \
            .rows_of(touched.select(*FOLDER)).join(touched, SCOPE, "left_semi")
        snaps = snap_store.rows_of(touched.select(*FOLDER)).join(touched, SCOPE, "left_semi")
        divisors = fac.factor_divisors(fac.factor_state(snaps))
        daily = con.daily_report(dated, divisors, readiness)
        _report_stores(spark, root)[1].replace(daily)

    return _start(stream, handle, root, "daily")


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    return _report_stores(spark, root)[1].read()


def read_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _report_stores(spark, root)[0].read()


def _text_stores(spark: SparkSession, root: str, catalog: DataFrame):
    from meterdrop.streaming.sources import FILE_TEXTS_SCHEMA
    empty = spark.createDataFrame([], FILE_TEXTS_SCHEMA)
    texts = cons.cataloged_texts(empty, catalog)
    cells = cons.consolidate(texts, cons.consolidated_schema(cons.file_headers(texts), texts))
    return (Store(spark, f"{root}/texts", texts.schema, TEXT_TABLE),
            Store(spark, f"{root}/consolidated", cells.schema, TEXT_TABLE))


def start_consolidation(texts_stream: DataFrame, catalog: DataFrame, root: str) -> StreamingQuery:
    """Append arriving text files to their family's consolidated table.

    The consolidated dataset is partitioned by family first, so each family
    is its own folder; a table whose files changed is rebuilt as a whole, so
    new columns widen it and earlier files get nulls there.
    """
    spark = texts_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        text_store, cell_store = _text_stores(spark, root, catalog)
        arrived = cons.cataloged_texts(batch, catalog)
        text_store.append_new(arrived, ["path"])
        touched = arrived.select(*TEXT_TABLE).distinct().checkpoint(eager=True)
        texts = text_store.rows_of(touched)
        schema = cons.consolidated_schema(cons.file_headers(texts), texts)
        cell_store.replace(cons.consolidate(texts, schema))

    return _start(texts_stream, handle, root, "consolidation")


def read_consolidated(spark: SparkSession, root: str, catalog: DataFrame) -> DataFrame:
    return _text_stores(spark, root, catalog)[1].read()


def _state_store(spark: SparkSession, root: str) -> Store:
    from meterdrop.streaming.sources import FACTOR_ROWS_SCHEMA
    empty_cat = cat.file_catalog(spark.createDataFrame([], LISTING_SCHEMA))
    state = fac.factor_state(fac.factor_snapshots(
        spark.createDataFrame([], FACTOR_ROWS_SCHEMA), empty_cat))
    return Store(spark, f"{root}/factor_state", state.schema, SCOPE)


def _changed_scopes(catalog: DataFrame, changed: DataFrame, families: list[str]) -> DataFrame:
    return (catalog.join(changed.select("path").distinct(), "path", "left_semi")
            .where(F.col("family").isin(*families)).select(*SCOPE).distinct())


def start_factor_upsert(listing_stream: DataFrame, factor_rows: DataFrame,
                        root: str) -> StreamingQuery:
    """Merge each newly listed snapshot file into the stored state of its scope.

    The scope's state is refolded from all of its snapshot files known so
    far, so a file that sorts before already applied ones still lands in its
    place in the order.
    """
    spark = listing_stream.sparkSession
    log = ListingStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = log.stage(batch)
        catalog = cat.file_catalog(staged.listing).checkpoint(eager=True)
        scopes = _changed_scopes(catalog, staged.new_publications, [FACTORS_FAMILY])
        files = catalog.join(scopes, SCOPE, "left_semi")
        state = fac.factor_state(fac.factor_snapshots(factor_rows, files))
        _state_store(spark, root).replace(state)
        staged.commit()

    return _start(listing_stream, handle, root, "factor_state")


def read_factor_state(spark: SparkSession, root: str) -> DataFrame:
    return _state_store(spark, root).read()


def _parsed_once(drop: Drop, root: str, batch_id: int) -> DataFrame:
    """The line totals of the drop's files, each publication parsed in one batch only.

    Totals are stored by the batch that parsed them, with the modification time of the
    file, and a replayed batch replaces its own.  Lines are read again only for files
    whose current publication has no stored lines; those of earlier publications are
    left out.
    """
    publication = ["path", "modified_at"]
    catalog = drop.catalog.where(F.col("family") == READINGS_FAMILY)

    def totals(rows: DataFrame, files: DataFrame) -> DataFrame:
        return rd.line_totals(rows, files, "modified_at").withColumn(
            "batch", F.lit(batch_id).cast("bigint"))

    rows = drop.input("reading_rows")
    store = Store(drop.spark, f"{root}/line_totals", totals(rows, catalog).schema, ["batch"])
    earlier = store.read().where(F.col("batch") < batch_id)
    stored = drop.staged(_same_folders(earlier, catalog).select(*publication).distinct(),
                         "stored-publications")
    fresh = drop.staged(_without(catalog, stored, publication), "new-publications")
    store.replace(totals(rd.sifted(rows, fresh), fresh), drop.spark.range(batch_id, batch_id + 1).toDF("batch"))
    outdated = drop.staged(_without(stored, catalog, publication), "outdated-publications")
    kept = _same_folders(store.read().where(F.col("batch") <= batch_id), catalog)
    return _without(kept, outdated, publication).drop("modified_at", "batch")


def _same_folders(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    return rows.join(catalog.select(*FOLDER).distinct(), FOLDER, "left_semi")


def _without(rows: DataFrame, others: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose ``key``, which may hold nulls, is not among ``others``."""
    others = others.select(*(F.col(c).alias(f"other_{c}") for c in key))
    same = [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in key]
    return rows.join(others, reduce(and_, same), "left_anti")


def start_drop_refresh(listing_stream: DataFrame, reading_rows: DataFrame,
                       factor_rows: DataFrame, root: str) -> StreamingQuery:
    """Keep catalog, quarantine and monthly and daily reports current.

    Each arriving publication of a reading or factor file marks its scope;
    only marked scopes are recomputed, from the stored listing of their
    folders and the parsed file contents, and their partitions replaced.
    Re-listings of unchanged files mark nothing.  The hours of a publication are parsed
    once; later batches take the stored totals of its lines.
    """
    spark = listing_stream.sparkSession
    log = ListingStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = log.stage(batch)
        cat_store, catalog, rej_store, rejected = _catalog_tables(spark, root, staged.listing)
        cat_store.replace(catalog)
        rej_store.replace(rejected)
        # The batch's work tables are removed once its partitions are replaced.
        with Drop(spark, listing=staged.listing, reading_rows=reading_rows,
                  factor_rows=factor_rows) as drop:
            scopes = _changed_scopes(drop.catalog, staged.new_publications,
                                     [READINGS_FAMILY, FACTORS_FAMILY])
            drop.line_totals = _parsed_once(drop, root, batch_id)
            monthly_store, daily_store = _report_stores(spark, root)
            monthly_store.replace(drop.monthly.join(scopes, SCOPE, "left_semi"), scopes)
            daily_store.replace(drop.daily.join(scopes, SCOPE, "left_semi"), scopes)
            refused = quarantine(drop).withColumn(
                "folder", F.coalesce(folder_of(F.col("path")),
                                     F.concat_ws("/", F.lit("/UsuariosK"), "retailer",
                                                 F.lit("SIC"), F.lit("COMERCIA"), "period")))
            Store(spark, f"{root}/rejected_inputs", refused.schema, ["folder"]).replace(
                refused, staged.new_rows.select("folder"))
        staged.commit()

    return _start(listing_stream, handle, root, "drop_refresh")
