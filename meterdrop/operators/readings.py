"""Hourly readings: validation, parsing and dating of ``aenc`` file lines.

Each ``aenc`` file holds one day of hourly readings per metering point
("frontier") and flow.  Lines arrive as text; copies of a whole file may be
delivered twice, so a (path, source_row) pair counts once.  Files whose folder
or serial do not give a valid date are rejected whole, and lines with a null
code or an unparseable hour are quarantined with the reason.

Reports need only the totals of a line, so ``line_totals`` reduces each line to
them in the task that scans it, and the 24 hours never enter a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdrop import SCOPE
from meterdrop.functions.arith import array_sum
from meterdrop.functions.dates import reading_date
from meterdrop.functions.values import is_missing, parse_numbers
from meterdrop.operators.catalog import READINGS_FAMILY

HOUR_TEXT = [f"hora_{i:02d}" for i in range(1, 25)]
HOURS = [f"h{i:02d}" for i in range(1, 25)]
DATED_COLUMNS = (["path", "source_row", "retailer", "period", "version", "serial",
                  "reading_date", "frontier", "flow", "grid_operator"] + HOURS)


def reading_files(catalog: DataFrame, *more: str) -> DataFrame:
    """Cataloged reading files with their reading date (null when invalid) and ``more`` columns."""
    return (catalog.where(F.col("family") == READINGS_FAMILY)
            .select("path", "retailer", "period", "version", "serial", "size_bytes",
                    reading_date(F.col("period"), F.col("serial")).alias("reading_date"), *more))


def distinct_lines(rows: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows equal in (path, source_row) are identical.

    The key is almost unique, so hashing on it spreads even a file that holds a
    large share of all rows evenly across tasks.  Copies are rare, so a
    map-side partial aggregation would not shrink the shuffle; hashing first
    and deduplicating after the exchange keeps the aggregation (and the
    validation that follows) in parallel tasks instead of in the scan task.
    """
    key = ["path", "source_row"]
    rest = F.any_value(F.struct(*[c for c in rows.columns if c not in key])).alias("line")
    return rows.repartition(*key).groupBy(*key).agg(rest).select(*key, "line.*")


def _dated_files(catalog: DataFrame, *more: str) -> DataFrame:
    return reading_files(catalog, *more).where(F.col("reading_date").isNotNull()).drop("size_bytes")


def sifted(reading_rows: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of ``files``, so that jobs on part of a drop parse no others.

    Only a hash of each path is broadcast, 8 bytes a file, and no line is shuffled.  Two
    paths may share a hash; the readings operators then join the files by their paths.
    """
    wanted = files.select(F.xxhash64("path").alias("path_hash"))
    return reading_rows.join(F.broadcast(wanted), F.xxhash64(reading_rows["path"]) == F.col("path_hash"),
                             "left_semi")


def _parsed(reading_rows: DataFrame) -> DataFrame:
    """Lines with their hours parsed, as the array ``hours``, in a projection of its own.

    Later steps use the hours several times; apart from them, a line is parsed once.
    Expressions over the array stay small, so the JVM compiles the code made from them;
    24 copies of each would be too long for it.
    """
    lines = reading_rows.withColumn("texts", F.array(*HOUR_TEXT))
    return lines.withColumn("hours", parse_numbers(F.col("texts")))


def _checked() -> list[Column]:
    """The identity of a parsed line, its reject reason (or null) and first bad column."""
    bad = F.zip_with("texts", "hours", lambda text, hour: hour.isNull() & ~is_missing(text))
    place = F.array_position(bad, True).cast("int") - 1
    bad_column = F.when(F.exists("hours", lambda hour: hour.isNull()),
                        F.get(F.array(*map(F.lit, HOUR_TEXT)), place))
    code = F.col("codigo_sic")
    reason = (F.when(code.isNull(), F.lit("null_code"))
              .when(bad_column.isNotNull(), F.lit("bad_number")))
    return [F.col("path"), F.col("source_row"), F.lower(code).alias("frontier"),
            F.col("impo_expo").alias("flow"), F.col("operador_red").alias("grid_operator"),
            reason.alias("reason"), F.when(code.isNotNull(), bad_column).alias("bad_column")]


def hour_totals(hours: Column) -> dict[str, Column]:
    """What the reports need of a line's 24 parsed hours, given as an array.

    ``consumption_stn`` is their total.  ``over_zero`` is the total of the hours
    divided by 0: an infinity with the sign of the hours, NaN when both signs
    occur, and 0 without any hour other than 0.  ``read_hours`` has bit i set when
    the i-th hour has a value.
    """
    high, low = F.array_max(hours), F.array_min(hours)
    over_zero = (F.when((high > 0) & (low < 0), F.lit(float("nan")))
                 .when(high > 0, F.lit(float("inf")))
                 .when(low < 0, F.lit(float("-inf")))
                 .otherwise(F.lit(0.0)))
    read = F.aggregate(F.reverse(hours), F.lit(0), lambda bits, hour: bits * 2 + hour.isNotNull().cast("int"))
    return {"consumption_stn": array_sum(hours), "over_zero": over_zero, "read_hours": read}


def line_totals(reading_rows: DataFrame, catalog: DataFrame, *more: str) -> DataFrame:
    """Lines of dated reading files with their totals and a reject reason or null.

    ``more`` names further columns of the catalog to give with each line.

    The join to the file table is many-to-one on path; adaptive execution
    broadcasts the file table when it is small and splits skewed paths
    otherwise.  It comes before the copies are dropped, so lines of other files
    are not shuffled.
    """
    lines = _parsed(reading_rows).select(
        *_checked(), *[total.alias(name) for name, total in hour_totals(F.col("hours")).items()])
    return distinct_lines(lines.join(_dated_files(catalog, *more), "path"))


def accepted(lines: DataFrame) -> DataFrame:
    """The lines without a reject reason."""
    return lines.where(F.col("reason").isNull()).drop("reason", "bad_column")


def rejected(lines: DataFrame) -> DataFrame:
    """The quarantined lines: null_code or bad_number with the first bad column."""
    return (lines.where(F.col("reason").isNotNull())
            .select("path", "source_row", "reason", "bad_column"))


def reading_rejects(reading_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The quarantined lines of dated reading files, with the reason."""
    return rejected(line_totals(reading_rows, catalog))


def classified_readings(reading_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of dated reading files with their 24 hours, totals and a reject reason or null."""
    lines = distinct_lines(reading_rows.join(_dated_files(catalog), "path"))
    files = ["retailer", "period", "version", "serial", "reading_date"]
    return _parsed(lines).select(
        *_checked(), *files, *(F.col("hours")[i].alias(h) for i, h in enumerate(HOURS)),
        *(total.alias(name) for name, total in hour_totals(F.col("hours")).items()))


def dated_readings(reading_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted reading lines with scope, date, lower-cased frontier and 24 hours."""
    return accepted(classified_readings(reading_rows, catalog)).select(*DATED_COLUMNS)


def _day_bit(date: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(date) - 1)


def reading_completeness(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Days and hours without a reading, per scope, frontier and flow.

    Only lines with a flow, dated in the month of their folder, count.  Days are
    kept as bits of a number, so each aggregation combines before its shuffle and
    repeated lines change nothing.  ``no_file_days`` counts the missing days on
    which the scope has no reading file either.
    """
    date = F.col("reading_date")
    in_month = F.date_format(date, "yyyy-MM") == F.col("period")
    days = F.bit_or(_day_bit(date))
    key = [*SCOPE, "frontier", "flow"]
    files = (reading_files(catalog).where(in_month).groupBy(*SCOPE).agg(days.alias("file_days")))
    months = (lines.where(F.col("flow").isNotNull() & in_month)
              .groupBy(*key, "reading_date").agg(F.bit_or("read_hours").alias("read_hours"))
              .groupBy(*key).agg(days.alias("days"),
                                 F.sum(24 - F.bit_count("read_hours")).alias("missing_hours")))
    first = F.to_date(F.concat("period", F.lit("-01")))
    dates = F.sequence(first, F.last_day(first))

    def lacks(day: Column, bits: str) -> Column:
        return F.col(bits).bitwiseAND(_day_bit(day)) == 0

    missing = F.filter(dates, lambda day: lacks(day, "days"))
    return (months.join(files, SCOPE)
            .select(*key, F.bit_count("days").cast("bigint").alias("read_days"),
                    missing.alias("missing_dates"),
                    F.size(F.filter(missing, lambda day: lacks(day, "file_days")))
                    .cast("bigint").alias("no_file_days"), "missing_hours"))
