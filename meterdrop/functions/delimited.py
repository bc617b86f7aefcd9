"""Tokenizing the published ';'-separated text, run inside Spark tasks.

The files use ';' between fields and '"' around fields that hold ';', quotes
or line breaks, with '""' for a quote inside.  Lines end at LF or CRLF;
blank lines are skipped and the first line is the header.  These helpers
turn one file's text into header names and cells; Spark runs them per Arrow
batch with ``mapInArrow`` and does all grouping and joining itself.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa

# Cells that mean "no value", besides the empty cell.
MISSING_TOKENS = frozenset(["", "NA", "NaN", "NULL", "null", "N/A", "nan"])
DELIMITER = ";"
QUOTE = '"'
BATCH_ROWS = 8192
LONE_CR = re.compile(r"\r(?!\n)")


def records(text: str) -> Iterator[list[str]]:
    """Non-blank records of the text, each a list of unquoted fields of any length.

    A CR without LF is text; the csv module would end a line there, so another
    character stands in for it while the text is split.
    """
    csv.field_size_limit(sys.maxsize)
    stand_in = None
    if LONE_CR.search(text):
        stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
        text = LONE_CR.sub(stand_in, text)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=DELIMITER, quotechar=QUOTE,
                        doublequote=True, strict=False)
    for fields in reader:
        if fields:
            yield [f.replace(stand_in, "\r") for f in fields] if stand_in else fields


def unique_names(raw: list[str]) -> list[str]:
    """Header names with '.1', '.2' ... appended to repeats, in order of appearance.

    A number whose name the header itself holds is passed over, so all names differ.
    """
    written, used, count = set(raw), set(), dict.fromkeys(raw, 0)
    names = []
    for name in raw:
        unique = name
        while unique in used or (unique != name and unique in written):
            count[name] += 1
            unique = f"{name}.{count[name]}"
        used.add(unique)
        names.append(unique)
    return names


def header(text: str | None) -> list[str] | None:
    """The raw header names of a file, or None when it has no non-blank line."""
    if not text:
        return None
    return next(records(text), None)


def cell_value(fields: list[str], pos: int) -> str | None:
    """Field ``pos`` of a line; None when absent or a missing-value token."""
    if pos >= len(fields):
        return None
    value = fields[pos]
    return None if value in MISSING_TOKENS else value


def file_cells(text: str | None, targets: list[str] | None = None):
    """Yield (row_index, column_pos, column_name, value) for every data line.

    Without ``targets`` the file's own columns are given, numbered from 1.
    With ``targets`` (a consolidated column list) every target column is given
    at its consolidated position, null where the file lacks it.  A line with
    more fields than the header gives no cells but keeps its position.
    """
    if not text:
        return
    lines = records(text)
    raw = next(lines, None)
    if raw is None:
        return
    names = unique_names(raw)
    if targets is None:
        layout = [(i + 1, name, i) for i, name in enumerate(names)]
    else:
        where = {name: i for i, name in enumerate(names)}
        layout = [(i + 1, name, where.get(name)) for i, name in enumerate(targets)]
    width = len(names)
    for row_index, fields in enumerate(lines):
        if len(fields) > width:
            continue
        for column_pos, name, src in layout:
            value = None if src is None else cell_value(fields, src)
            yield row_index, column_pos, name, value


CELL_FIELDS = [("row_index", pa.int64()), ("column_pos", pa.int32()),
               ("column_name", pa.string()), ("value", pa.string())]
HEADER_FIELDS = [("column_pos", pa.int32()), ("raw_name", pa.string()),
                 ("column_name", pa.string())]


def _flush(keep: list[str], kept: dict[str, list], out: dict[str, list],
           fields: list[tuple[str, pa.DataType]], schema: pa.Schema) -> pa.RecordBatch:
    arrays = {name: kept[name] for name in keep}
    arrays.update(out)
    batch = pa.RecordBatch.from_pydict(arrays, schema=schema)
    for name in keep:
        kept[name] = []
    for name, _ in fields:
        out[name] = []
    return batch


def cells_mapper(keep: list[str], schema: pa.Schema, with_targets: bool):
    """A ``mapInArrow`` function from (keep..., content[, targets]) to cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = {name: [] for name in keep}
        out = {name: [] for name, _ in CELL_FIELDS}
        for batch in batches:
            cols = batch.to_pydict()
            targets = cols["targets"] if with_targets else [None] * batch.num_rows
            for i, text in enumerate(cols["content"]):
                for cell in file_cells(text, targets[i] if with_targets else None):
                    for name in keep:
                        kept[name].append(cols[name][i])
                    for (name, _), v in zip(CELL_FIELDS, cell):
                        out[name].append(v)
                    if len(out["value"]) >= BATCH_ROWS:
                        yield _flush(keep, kept, out, CELL_FIELDS, schema)
        if out["value"]:
            yield _flush(keep, kept, out, CELL_FIELDS, schema)
    return run


def headers_mapper(keep: list[str], schema: pa.Schema):
    """A ``mapInArrow`` function from (keep..., content) to header columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = {name: [] for name in keep}
        out = {name: [] for name, _ in HEADER_FIELDS}
        for batch in batches:
            cols = batch.to_pydict()
            for i, text in enumerate(cols["content"]):
                raw = header(text)
                if raw is None:
                    continue
                for pos, (name, unique) in enumerate(zip(raw, unique_names(raw)), start=1):
                    for k in keep:
                        kept[k].append(cols[k][i])
                    out["column_pos"].append(pos)
                    out["raw_name"].append(name)
                    out["column_name"].append(unique)
            if len(out["column_pos"]) >= BATCH_ROWS:
                yield _flush(keep, kept, out, HEADER_FIELDS, schema)
        if out["column_pos"]:
            yield _flush(keep, kept, out, HEADER_FIELDS, schema)
    return run
