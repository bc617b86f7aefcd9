"""Text parsing rules, stored partitions, and the jobs that write tables and workbooks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from meterdrop.functions.delimited import file_cells, records, unique_names
from meterdrop.functions.values import parse_number


def test_lines_end_at_lf_or_crlf_and_fields_have_any_length():
    long = "x" * 200_000
    text = f'A;B\r\n1\r2;"a\r\nb"\n{long};"\r"\r\n'
    assert list(records(text)) == [["A", "B"], ["1\r2", "a\r\nb"], [long, "\r"]]


def test_repeated_names_stay_unique():
    assert unique_names(["A", "A", "A.1", "A"]) == ["A", "A.2", "A.1", "A.3"]
    cells = {name: value for _, _, name, value in file_cells("A;A;A.1\n1;2;3\n")}
    assert cells == {"A": "1", "A.2": "2", "A.1": "3"}


def test_a_number_does_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("12.5",), ("12.5\n",)], "t string")
    assert [r[0] for r in df.select(parse_number(F.col("t"))).collect()] == [12.5, None]
