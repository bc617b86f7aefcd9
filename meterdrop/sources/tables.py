"""Loading the parsed drop tables stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("meter_files", "reading_rows", "factor_rows", "file_texts", "report_requests")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class DropTables:
    """The inputs of the jobs, each a lazily read DataFrame.

    meter_files      the listing: one row per observation of a path
    reading_rows     parsed lines of hourly-reading (aenc) files
    factor_rows      parsed lines of loss-factor snapshot (tfroc) files
    file_texts       whole text of files of the other families
    report_requests  what users asked the jobs to run
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def meter_files(self) -> DataFrame:
        return self.table("meter_files")

    @property
    def reading_rows(self) -> DataFrame:
        return self.table("reading_rows")

    @property
    def factor_rows(self) -> DataFrame:
        return self.table("factor_rows")

    @property
    def file_texts(self) -> DataFrame:
        return self.table("file_texts")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")
