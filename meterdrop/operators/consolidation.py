"""Consolidation: stacking all files of a family and version into one table.

Files of the free-form families (agent balances, arrears, dispatch ...) are
published as ';'-separated text whose header can drift between months:
columns get added or reordered.  A consolidated table aligns columns by name.
Its columns are the union of the files' header names in first-seen order
(files in listing order, then header position); a file lacking a column gets
nulls there.  Nothing is deduplicated and no date or file column is added.

Tables are given cell by cell (path, row_index, column_pos, column_name,
value), so one schema fits every family and header layout.  Text is parsed in
the tasks that hold it; only headers (one small row per column) are grouped.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)

from meterdrop.functions.delimited import cells_mapper, headers_mapper
from meterdrop.functions.values import PLAIN_DECIMAL, PLAIN_INTEGER

TABLE = ["retailer", "period", "family", "version"]
FILE_INFO = ["path", *TABLE, "list_pos"]

_SPARK_TYPES = {"path": StringType(), "retailer": StringType(), "period": StringType(),
                "family": StringType(), "version": StringType(), "list_pos": LongType(),
                "row_index": LongType(), "column_pos": IntegerType(),
                "column_name": StringType(), "value": StringType(), "raw_name": StringType()}
_ARROW_TYPES = {StringType(): pa.string(), LongType(): pa.int64(), IntegerType(): pa.int32()}


def _schemas(columns: list[str]) -> tuple[StructType, pa.Schema]:
    spark = StructType([StructField(c, _SPARK_TYPES[c]) for c in columns])
    arrow = pa.schema([(c, _ARROW_TYPES[_SPARK_TYPES[c]]) for c in columns])
    return spark, arrow


CELL_COLUMNS = ["row_index", "column_pos", "column_name", "value"]


def cataloged_texts(file_texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Texts of cataloged files with their folder, family, version and list_pos."""
    return file_texts.join(catalog.select(*FILE_INFO), "path")


def empty_texts(texts: DataFrame) -> DataFrame:
    """Cataloged text files with empty content: nothing can be read from them."""
    return texts.where(F.col("content") == "").select("path", F.lit("empty_content").alias("reason"))


def delimited_scan(texts: DataFrame) -> DataFrame:
    """Every cell of every file in its own column layout."""
    spark_schema, arrow_schema = _schemas(["path"] + CELL_COLUMNS)
    return (texts.select("path", "content")
            .mapInArrow(cells_mapper(["path"], arrow_schema, with_targets=False), spark_schema))


def file_headers(texts: DataFrame) -> DataFrame:
    """Header columns of every file with content: raw and de-duplicated names."""
    spark_schema, arrow_schema = _schemas(["path", "column_pos", "raw_name", "column_name"])
    return (texts.select("path", "content")
            .mapInArrow(headers_mapper(["path"], arrow_schema), spark_schema))


def header_variants(headers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct header layouts per family and version, with file counts."""
    per_file = (headers.groupBy("path")
                .agg(F.sort_array(F.collect_list(F.struct("column_pos", "raw_name"))).alias("h"))
                .select("path", F.col("h.raw_name").alias("header")))
    return (per_file.join(catalog.select("path", "family", "version"), "path")
            .groupBy("family", "version", "header")
            .agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("first_path")))


def consolidated_schema(headers: DataFrame, texts: DataFrame) -> DataFrame:
    """Columns of each consolidated table in first-seen order, with file counts."""
    info = texts.select(*FILE_INFO)
    cols = (headers.join(info, "path")
            .groupBy(*TABLE, "column_name")
            .agg(F.min(F.struct("list_pos", "column_pos")).alias("first"),
                 F.count(F.lit(1)).alias("files")))
    order = Window.partitionBy(*TABLE).orderBy("first")
    return cols.select(*TABLE, "column_name",
                       F.row_number().over(order).cast("int").alias("column_pos"), "files")


def consolidate(texts: DataFrame, schema: DataFrame) -> DataFrame:
    """Cells of every consolidated table: each file line times each table column.

    Each file is joined to its table's column list (one small row per table),
    then parsed where it lies; no file content is shuffled twice.
    """
    targets = (schema.groupBy(*TABLE)
               .agg(F.sort_array(F.collect_list(F.struct("column_pos", "column_name")))
                    .alias("cols"))
               .select(*TABLE, F.col("cols.column_name").alias("targets")))
    spark_schema, arrow_schema = _schemas(FILE_INFO + CELL_COLUMNS)
    files = texts.join(targets, TABLE).select(*FILE_INFO, "content", "targets")
    cells = files.mapInArrow(cells_mapper(FILE_INFO, arrow_schema, with_targets=True),
                             spark_schema)
    return cells.select(*TABLE, "path", "list_pos", *CELL_COLUMNS)


def inferred_type(value: Column) -> Column:
    """The type of a column from all its values: bigint, else double, else string.

    A column with no values is double, as an all-missing column reads.
    """
    present = value.isNotNull()
    not_int = present & ~(value.rlike(PLAIN_INTEGER) & value.try_cast("bigint").isNotNull())
    not_dec = present & ~value.rlike(PLAIN_DECIMAL)
    return (F.when(F.count(value) == 0, F.lit("double"))
            .when(F.count_if(not_int) == 0, F.lit("bigint"))
            .when(F.count_if(not_dec) == 0, F.lit("double"))
            .otherwise(F.lit("string")))


def column_types(cells: DataFrame) -> DataFrame:
    """The inferred type of each consolidated column, with its number of values."""
    value = F.col("value")
    return cells.groupBy(*TABLE, "column_name").agg(
        inferred_type(value).alias("data_type"), F.count(value).alias("non_null"))
