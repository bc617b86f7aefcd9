"""Helpers shared by the training-data jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdrop.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write df under the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs a task and not the whole lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so a task holds few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest id reachable over links (a, b), for every linked node.

    Alternates two steps until nothing changes.  The first ties each node's
    larger neighbours to the smallest one, the second ties a node's smaller
    neighbours to the smallest one.  A hub is never gathered: its minimum is
    combined before the shuffle and joined back to its links.  Null ends and
    loops are ignored; no links give an empty table.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .where("a is not null and b is not null and a != b").distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        seen = mark
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo")).distinct())
        large = stage(large, "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo != m").select("lo", "m")
        edges = stage(small.union(least.select("hi", "m")).toDF("hi", "lo").distinct(), "links")


def number_rows(df: DataFrame, *order) -> DataFrame:
    """df with `position`, its place from 0 on in the given order, staged.

    Rows are sorted in ranges, and each range starts after the rows of earlier
    ones, so no task holds them all.
    """
    placed = stage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "ordered")
    # One row per range.
    ranges = placed.groupBy(F.shiftright("place", 33).alias("range")).agg(
        F.count("*").alias("rows")).selectExpr(
        "range", "sum(rows) over (order by range) - rows as earlier")
    return placed.withColumn("range", F.shiftright("place", 33)).join(
        F.broadcast(ranges), "range").withColumn(
        "position", F.expr("earlier + (place & 8589934591L)")).drop("range", "place", "earlier")
