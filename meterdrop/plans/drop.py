"""The plan of one drop: catalog, readings, factors and reports.

Every property returns a DataFrame built from the drop tables.  The catalog and
the validated snapshots, small tables that several branches read, are written as
work tables on first use; all else is one Catalyst plan from the Parquet scans to
the result, so column pruning and filter pushdown reach the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterdrop.operators import catalog as cat
from meterdrop.operators import consolidation as cons
from meterdrop.operators import consumption as con
from meterdrop.operators import factors as fac
from meterdrop.operators import readings as rd
from meterdrop.session import work_dir
from meterdrop.sources.tables import DropTables


class Drop:
    """All derived tables of one drop, given its input tables.

    ``listing`` may be replaced (for example by the listing as of a past
    moment); the other inputs are the parsed file contents.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, *,
                 listing: DataFrame | None = None, reading_rows: DataFrame | None = None,
                 factor_rows: DataFrame | None = None, file_texts: DataFrame | None = None,
                 report_requests: DataFrame | None = None):
        self.spark = spark
        self._tables = DropTables(spark, folder) if folder else None
        self._work_paths: list[str] = []
        self._inputs = {"meter_files": listing, "reading_rows": reading_rows,
                        "factor_rows": factor_rows, "file_texts": file_texts,
                        "report_requests": report_requests}

    def input(self, name: str) -> DataFrame:
        given = self._inputs.get(name)
        if given is not None:
            return given
        if self._tables is None:
            raise ValueError(f"no input for {name}")
        return self._tables.table(name)

    def provide(self, name: str, rows: DataFrame) -> None:
        """Set an input that was read with the help of this drop's catalog."""
        self._inputs[name] = rows

    # catalog
    @cached_property
    def catalog(self) -> DataFrame:
        """The file catalog, written once per drop as a work table and read back.

        It holds one row per file, tiny next to the file contents, and several
        branches of every report read it.  Reading it back from storage
        computes it once and cuts its lineage: otherwise the optimizer copies
        the name-parsing predicates through the join on path onto every row of
        the reading and factor scans (a checkpoint keeps those constraints).
        """
        return self.staged(cat.file_catalog(self.input("meter_files")), "catalog")

    def staged(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` to a new work folder and return it read back.

        Intermediate tables that several branches of a report read (the
        catalog, the validated snapshots) are computed once this
        way, and their lineage is cut so that a lost executor recomputes from
        the stored table rather than from the raw inputs.
        """
        path = work_dir(self.spark, name)
        self._work_paths.append(path)
        df.write.partitionBy(*partition_by or ()).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Remove the work tables this drop wrote, once its results are stored.

        Only folders created by this object in this run are removed.  Its
        DataFrames read those tables, so they must not be used afterwards.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self._work_paths:
            path = jvm.org.apache.hadoop.fs.Path(self._work_paths.pop())
            path.getFileSystem(conf).delete(path, True)
        for name in [k for k in vars(self) if not k.startswith("_") and k not in ("spark",)]:
            del self.__dict__[name]

    def __enter__(self) -> Drop:
        return self

    def __exit__(self, *exc) -> None:
        self.release()

    @cached_property
    def readiness(self) -> DataFrame:
        return cat.scope_readiness(self.catalog)

    # readings
    @cached_property
    def line_totals(self) -> DataFrame:
        """Every reading line of a dated file with its totals and its reject reason."""
        return rd.line_totals(self.input("reading_rows"), self.catalog)

    def keep_line_totals(self) -> None:
        """Store the totals of all lines, for jobs that write several reports from them."""
        self.line_totals = self.staged(self.line_totals, "line-totals")

    @cached_property
    def lines(self) -> DataFrame:
        return rd.accepted(self.line_totals)

    @cached_property
    def dated(self) -> DataFrame:
        return rd.dated_readings(self.input("reading_rows"), self.catalog)

    @cached_property
    def reading_rejects(self) -> DataFrame:
        return rd.rejected(self.line_totals)

    # factors
    @cached_property
    def classified_factors(self) -> DataFrame:
        """Every snapshot line of a cataloged file, parsed and with its reject reason."""
        return self.staged(fac.classified_factor_rows(self.input("factor_rows"), self.catalog),
                            "classified-factors")

    @cached_property
    def snapshots(self) -> DataFrame:
        return fac.accepted_snapshots(self.classified_factors)

    @cached_property
    def factor_rejects(self) -> DataFrame:
        return fac.rejected_snapshots(self.classified_factors)

    @cached_property
    def state(self) -> DataFrame:
        return fac.factor_state(self.snapshots)

    @cached_property
    def divisors(self) -> DataFrame:
        return fac.factor_divisors(self.state)

    # consumption
    @cached_property
    def monthly(self) -> DataFrame:
        return con.monthly_report(self.lines, self.divisors, self.readiness)

    @cached_property
    def daily(self) -> DataFrame:
        return con.daily_report(self.lines, self.divisors, self.readiness)

    # text families
    @cached_property
    def texts(self) -> DataFrame:
        return cons.cataloged_texts(self.input("file_texts"), self.catalog)

    @cached_property
    def headers(self) -> DataFrame:
        return cons.file_headers(self.texts)

    @cached_property
    def table_schema(self) -> DataFrame:
        return cons.consolidated_schema(self.headers, self.texts)

    @cached_property
    def consolidated(self) -> DataFrame:
        return cons.consolidate(self.texts, self.table_schema)
