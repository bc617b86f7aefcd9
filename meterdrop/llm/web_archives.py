"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC file opens with a version block.  Version 1 describes each record in five
fields, version 2 in ten, and the last field declares the length of what follows.
Conversion gives every record what WARC asks for beyond that: an identifier, an ISO
timestamp, a type and a payload digest.  A record whose payload another one already
holds becomes a revisit, which names that record instead of repeating the payload.

Files may be compressed.  Each is read as a stream by one task, so that a task holds
one file in its stored form and one record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import stage

FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000
ARC_RECORDS = ("record_id string, info_id string, type string, url string, ip string, date string, "
               "mime string, head binary, payload binary, payload_bytes long, payload_digest string")
WARC_RECORDS = ("record_id string, type string, url string, date string, refers_to string, "
                "head string, payload binary, payload_bytes long, payload_digest string")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(digits: str) -> str:
    """An ARC date (up to YYYYMMDDhhmmss, later parts may be missing) in ISO form."""
    full = digits[:14] + "00000101000000"[len(digits[:14]):]
    return "{}-{}-{}T{}:{}:{}Z".format(full[:4], *(full[i:i + 2] for i in range(4, 14, 2)))


def _record_id(archive: str, offset: int) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}"


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload behind it."""
    end = re.search(rb"\r?\n\r?\n", content) if content.startswith(b"HTTP/") else None
    if end:
        return content[:end.end()], content[end.end():]
    return (content, b"") if content.startswith(b"HTTP/") else (b"", content)


def arc_records(archive: str, file: BinaryIO) -> Iterator[tuple]:
    """Records of an ARC file in the columns of ARC_RECORDS.

    Lines that are no record header of the file's version are passed over, so damage
    costs the damaged records only.  A record cut off by the end of the file keeps
    what there is.
    """
    fields, info, offset = FIELDS[b"1"], None, 0
    while line := file.readline():
        start, offset = offset, offset + len(line)
        opening = b""
        if line.startswith(b"filedesc:"):
            opening = file.readline()
            fields = FIELDS.get(opening.split(b" ")[0], fields)
        values = line.decode("utf-8", "replace").strip("\r\n").rsplit(" ", len(fields) - 1)
        record = dict(zip(fields, values))
        if not (len(values) == len(fields) and re.fullmatch("[0-9]+", record["length"])
                and re.fullmatch("[0-9]{4,}", record["date"])):
            offset += len(opening)
            continue
        content = opening + file.read(max(0, int(record["length"]) - len(opening)))
        offset += len(content)
        head, payload = _split_http(content)
        record_id = _record_id(archive, start)
        info = record_id if opening else info
        yield (record_id, info, "warcinfo" if opening else "response" if head else "resource",
               record["url"], record["ip"], iso_date(record["date"]), record["mime"], head, payload,
               len(payload), payload_digest(payload))


def warc_records(archive: str, file: BinaryIO) -> Iterator[tuple]:
    """Records of a WARC file in the columns of WARC_RECORDS.

    Length and digest are taken from the payload itself; a revisit has none, so its
    length is null and its digest the declared one.
    """
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        named = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.lower()] = value.strip()
        content = file.read(int(named.get("content-length", 0)))
        kind = named.get("warc-type")
        head, payload = _split_http(content)
        known = (None, None, named.get("warc-payload-digest", "").removeprefix("sha1:")) \
            if kind == "revisit" else (payload, len(payload), payload_digest(payload))
        yield (named.get("warc-record-id", "").strip("<>"), kind, named.get("warc-target-uri"),
               named.get("warc-date"), named.get("warc-refers-to", "").strip("<>") or None,
               head.decode("utf-8", "replace"), *known)


def _read(spark: SparkSession, path: str, columns: str, payloads: bool,
          parse: Callable[[str, BinaryIO], Iterator[tuple]]) -> DataFrame:
    """One row per record of all files; without `payloads` that column is null."""
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    schema = pa.schema([(n, kinds[t]) for n, t in (c.split() for c in columns.split(", "))])
    hidden = schema.names.index("payload")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(*batch.columns):
                file = io.BytesIO(content.as_buffer())
                if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b":
                    file = io.BufferedReader(gzip.GzipFile(fileobj=file))
                rows, held = [], 0
                for row in parse(archive.as_py(), file):
                    held += len(row[hidden] or b"")
                    rows.append(row if payloads else (*row[:hidden], None, *row[hidden + 1:]))
                    if held > 1 << 23 or len(rows) == 1000:
                        yield _batch(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(run, columns)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the ARC files under `path`; see ARC_RECORDS."""
    return _read(spark, path, ARC_RECORDS, payloads, arc_records)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files under `path`; see WARC_RECORDS."""
    return _read(spark, path, WARC_RECORDS, payloads, warc_records)


def revisits(records: DataFrame, first_by: Column, least_bytes: int = 0) -> DataFrame:
    """record_id and refers_to of responses that repeat the payload of another.

    Among equal payloads of at least `least_bytes`, the record first in `first_by`
    stays a response.  Digests are combined before their shuffle, so one payload may
    fill a large share of all records.
    """
    pages = records.where("type = 'response'").where(F.col("payload_bytes") >= least_bytes).select(
        "record_id", "payload_digest", first_by.alias("place"))
    firsts = pages.groupBy("payload_digest").agg(
        F.min(F.struct("place", "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return pages.join(firsts, "payload_digest").where("record_id != first.record_id").select(
        "record_id", F.col("first.record_id").alias("refers_to"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write rows of ARC_RECORDS and refers_to as WARC files.

    A record ends in two line breaks, which are the line separator of the text
    writer, so Spark commits the files as it does those of any table.
    """
    repeated = F.col("refers_to").isNotNull()
    block = F.when(repeated, F.col("head")).otherwise(F.concat("head", "payload"))

    def named(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    # Fields without a value are null and left out.
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"),
        named("WARC-Type", F.when(repeated, F.lit("revisit")).otherwise(F.col("type"))),
        named("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        named("WARC-Date", F.col("date")),
        F.when(F.col("type") != "warcinfo", named("WARC-Target-URI", F.col("url"))),
        F.when(F.col("type") != "warcinfo", named("WARC-IP-Address", F.col("ip"))),
        F.when(F.col("type") != "warcinfo", named(
            "WARC-Warcinfo-ID", F.concat(F.lit("<"), "info_id", F.lit(">")))),
        named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        named("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        F.when(repeated, named("WARC-Profile", F.lit(REVISIT_PROFILE))),
        named("Content-Type", F.when(F.col("type") == "response", F.lit(
            "application/http; msgtype=response")).otherwise(F.col("mime"))),
        named("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    record = F.concat(F.encode(lines, "UTF-8"), block)
    records.select(record.cast("string")).write.options(
        lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str,
                     first_by: Column | None = None, least_bytes: int = 0) -> None:
    """Convert the ARC files under `arc_path` to WARC files under the new `warc_path`.

    Identifiers are derived from a record's file and offset, so a repeated task gives
    the same ones.  Of equal payloads the record first in `first_by` (a column over
    ARC_RECORDS; by default date, then identifier) is kept, and others revisit it.
    Empty payloads are equal to each other.  Files without records give none.
    """
    order = F.struct("date", "record_id") if first_by is None else first_by
    again = stage(revisits(read_arc(spark, arc_path, payloads=False), order, least_bytes), "revisits")
    write_warc(read_arc(spark, arc_path).join(again, "record_id", "left"), warc_path)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Rows of WARC_RECORDS without payload, with `original`: the header of the response
    that a revisit refers to, else null.  A revisit takes that response's length.
    """
    records = records.drop("payload")
    originals = records.where("type = 'response'").select(
        F.col("record_id").alias("of"), F.col("head").alias("original"),
        F.col("payload_bytes").alias("original_bytes"))
    return records.join(originals, F.col("refers_to") == F.col("of"), "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("of", "original_bytes")
