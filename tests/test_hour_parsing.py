"""Hours of reading lines: exact parsing, in code that the JVM compiles."""

import re

from pyspark.sql import functions as F

from meterdrop.functions.values import parse_number, parse_numbers
from meterdrop.operators import catalog


def test_texts_parse_alike_alone_and_in_an_array(spark):
    # Texts made up for the test: a cast takes many of them, though they are no plain decimals.
    odd = ["1e3", "5.", ".5", "-.5", "+.5", " 7", "7 ", "1d", "NaN", "Infinity", "0x1p3", "1;2", ";3", "4;",
           "1.2.3", "1,5", "--1", "+-1", "-", "", "NA", None, "7\n", "1" * 400, "+1.50", "-0", "-0.0", "12"]
    rows = spark.createDataFrame([(t, [t, "1.5"]) for t in odd], "t string, a array<string>")
    found = rows.select(parse_number(F.col("t")).cast("string").alias("alone"),
                        parse_numbers(F.col("a")).cast("array<string>").alias("all")).collect()
    assert [r.all for r in found] == [[r.alone, "1.5"] for r in found]
