"""Text parsing and consolidation against an independent pandas parse."""

from __future__ import annotations

import io
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from meterdrop.operators import consolidation as cons
from meterdrop.plans import queries as q
from meterdrop.plans.drop import Drop
from tests.compare import duck_rows
from meterdrop.operators.catalog_sql import FILE_CATALOG

MISSING = ["", "NA", "NaN", "NULL", "null", "N/A", "nan"]


def pandas_frame(text: str) -> pd.DataFrame:
    return pd.read_csv(io.StringIO(text), sep=";", dtype=str, keep_default_na=False,
                       na_values=MISSING, skip_blank_lines=True)


def _v(x):
    return None if (x is None or (isinstance(x, float) and math.isnan(x))) else x


def expected_cells(folder: str) -> list[tuple]:
    _, catalog = duck_rows(folder, FILE_CATALOG)
    cataloged = {r[0] for r in catalog}
    con = duckdb.connect()
    texts = con.execute(
        f"SELECT path, content FROM read_parquet('{os.path.join(folder, 'file_texts.parquet')}')"
    ).fetchall()
    out = []
    for path, content in texts:
        if path not in cataloged or not content or not content.strip("\r\n"):
            continue
        frame = pandas_frame(content)
        for i, row in enumerate(frame.itertuples(index=False)):
            for j, name in enumerate(frame.columns):
                out.append((path, i, j + 1, name, _v(row[j])))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


def test_delimited_scan_matches_pandas(spark, drop_dir):
    got = sorted((tuple(r) for r in q.delimited_scan(spark, drop_dir).collect()),
                 key=lambda r: (r[0], r[1], r[2]))
    assert got == expected_cells(drop_dir)


def test_header_names_deduplicated(spark):
    # Made-up file with a repeated column name and quoted separators.
    texts = spark.createDataFrame(
        [("/d/x0101.TxF", 'A;VALOR;VALOR\r\n"p;q";1;2\r\n\r\nNA;"say ""hi""";\n')],
        "path string, content string")
    cells = [tuple(r) for r in cons.delimited_scan(texts).orderBy("row_index", "column_pos").collect()]
    assert cells == [
        ("/d/x0101.TxF", 0, 1, "A", "p;q"), ("/d/x0101.TxF", 0, 2, "VALOR", "1"),
        ("/d/x0101.TxF", 0, 3, "VALOR.1", "2"), ("/d/x0101.TxF", 1, 1, "A", None),
        ("/d/x0101.TxF", 1, 2, "VALOR", 'say "hi"'), ("/d/x0101.TxF", 1, 3, "VALOR.1", None),
    ]


def test_consolidation_aligns_drifting_headers(spark):
    # Made-up folder: the second file drops column A and adds C.
    listing = spark.createDataFrame(
        [("/UsuariosK/R1/SIC/COMERCIA/2021-05/misc0501.TxF", 10),
         ("/UsuariosK/R1/SIC/COMERCIA/2021-05/misc0502.TxF", 10)],
        "path string, size_bytes long").withColumns({
            "modified_at": F.lit("2021-05-03 00:00:00").cast("timestamp_ntz"),
            "listed_at": F.lit("2021-05-03 00:00:00").cast("timestamp_ntz")})
    texts = spark.createDataFrame(
        [("/UsuariosK/R1/SIC/COMERCIA/2021-05/misc0501.TxF", "K;A;B\nNariño;1;2\n\nNA;3;4"),
         ("/UsuariosK/R1/SIC/COMERCIA/2021-05/misc0502.TxF", 'K;B;C\n"a;b";20;7\n"a;b";20;7')],
        "path string, content string")
    drop = Drop(spark, listing=listing, file_texts=texts)
    cells = drop.consolidated
    table = {}
    for r in cells.collect():
        table.setdefault((r.path[-12:], r.row_index), {})[r.column_name] = r.value
    assert table == {
        ("misc0501.TxF", 0): {"K": "Nariño", "A": "1", "B": "2", "C": None},
        ("misc0501.TxF", 1): {"K": None, "A": "3", "B": "4", "C": None},
        ("misc0502.TxF", 0): {"K": "a;b", "A": None, "B": "20", "C": "7"},
        ("misc0502.TxF", 1): {"K": "a;b", "A": None, "B": "20", "C": "7"},
    }
    order = [tuple(r) for r in drop.table_schema.orderBy("column_pos")
             .select("column_name", "column_pos", "files").collect()]
    assert order == [("K", 1, 2), ("A", 2, 1), ("B", 3, 2), ("C", 4, 1)]
    types = {r.column_name: r.data_type for r in cons.column_types(cells).collect()}
    assert types == {"K": "string", "A": "bigint", "B": "bigint", "C": "bigint"}


def test_consolidated_tables_match_pandas(spark, drop_dir):
    """Each table's cells equal the pandas frames concatenated by column name."""
    drop = Drop(spark, drop_dir)
    got = {(r.path, r.row_index, r.column_name): (r.column_pos, r.value)
           for r in drop.consolidated.collect()}
    _, catalog = duck_rows(drop_dir, FILE_CATALOG)
    info = {r[0]: r for r in catalog}
    con = duckdb.connect()
    texts = dict(con.execute(
        f"SELECT path, content FROM read_parquet('{os.path.join(drop_dir, 'file_texts.parquet')}')"
    ).fetchall())
    groups: dict[tuple, list] = {}
    for path, content in texts.items():
        if path in info and content and content.strip("\r\n"):
            r = info[path]
            groups.setdefault((r[1], r[2], r[4], r[6]), []).append((r[9], path, content))
    expected = {}
    for files in groups.values():
        files.sort()
        frames = [(path, pandas_frame(content)) for _, path, content in files]
        columns: list[str] = []
        for _, frame in frames:
            columns += [c for c in frame.columns if c not in columns]
        for path, frame in frames:
            for i, row in enumerate(frame.to_dict("records")):
                for pos, c in enumerate(columns, start=1):
                    expected[(path, i, c)] = (pos, _v(row.get(c)))
    assert got == expected
