"""Hand-written ARC files of both versions, converted and read back."""

import gzip
import os

from pyspark.sql import functions as F

from meterdrop.llm import web_archives as wa

HTTP = b"HTTP/1.0 200 OK\r\nServer: a\r\n\r\n"


def arc_file(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """Made-up pages as (address, date, content) in a file of that version."""
    middle = "" if version == 1 else "200 - - 0 made-up.arc "
    opening = f"{version} 0 Test\nURL IP-address ... Archive-length\n".encode()
    out = f"filedesc://made-up.arc 0.0.0.0 19960923 text/plain {middle}{len(opening)}\n".encode() + opening
    for url, date, content in records:
        out += f"\n{url} 192.0.2.7 {date} text/html {middle}{len(content)}\n".encode() + content
    return out + b"\n"


def convert(spark, scratch, files: dict[str, bytes], **options):
    os.mkdir(f"{scratch}/arc")
    for name, data in files.items():
        with open(f"{scratch}/arc/{name}", "wb") as file:
            file.write(data)
    wa.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc", **options)
    return wa.read_warc(spark, f"{scratch}/warc")


def test_both_versions_and_payloads_survive(spark, scratch):
    tricky = [b"", b"\xff\x00\xfe", b"a\r\n\r\nWARC/1.0\r\n\r\nb", b"http://x 1.1.1.1 2001 text 3\nabc",
              "ñ漢".encode() * 40_000]
    one = arc_file(1, [(f"http://h/{i} x", "19991231235959", HTTP + t) for i, t in enumerate(tricky)])
    two = arc_file(2, [("dns:h", "2001", b"h 192.0.2.7"), ("http://h/late", "20020304", HTTP + b"late")])
    records = convert(spark, scratch, {"a.arc": one, "b.arc.gz": gzip.compress(two)}).collect()
    pages = {r.url: r for r in records if r.type == "response"}
    assert [bytes(pages[f"http://h/{i} x"].payload) for i in range(len(tricky))] == tricky
    assert pages["http://h/0 x"].date == "1999-12-31T23:59:59Z"
    assert pages["http://h/late"].date == "2002-03-04T00:00:00Z"
    assert pages["http://h/0 x"].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert [(r.url, r.date, bytes(r.payload)) for r in records if r.type == "resource"] == [
        ("dns:h", "2001-01-01T00:00:00Z", b"h 192.0.2.7")]
    assert sum(r.type == "warcinfo" for r in records) == 2
    assert len({r.record_id for r in records}) == len(records)


def test_equal_payloads_become_revisits(spark, scratch):
    pages = [("http://h/3", "2003", HTTP + b"same"), ("http://h/1", "2001", HTTP + b"same"),
             ("http://h/2", "2002", HTTP + b"same"), ("http://h/4", "2004", HTTP + b"own"),
             ("http://h/5", "2005", HTTP), ("http://h/6", "2006", HTTP)]
    records = convert(spark, scratch, {"a.arc": arc_file(1, pages)}, least_bytes=1)
    by_id = {r.record_id: r.url for r in records.collect()}
    found = {r.url: (r.type, by_id.get(r.refers_to), r.payload_bytes)
             for r in wa.resolve_revisits(records.where("type != 'warcinfo'")).collect()}
    assert found == {"http://h/1": ("response", None, 4), "http://h/2": ("revisit", "http://h/1", 4),
                     "http://h/3": ("revisit", "http://h/1", 4), "http://h/4": ("response", None, 3),
                     "http://h/5": ("response", None, 0), "http://h/6": ("response", None, 0)}


def test_order_of_the_caller_decides_which_record_stays(spark, scratch):
    pages = [(f"http://h/{i}", f"200{i}", HTTP + b"same") for i in (1, 2, 3)]
    records = convert(spark, scratch, {"a.arc": arc_file(2, pages)}, first_by=F.expr("-int(right(url, 1))"))
    assert [r.url for r in records.where("type = 'response'").collect()] == ["http://h/3"]


def test_damage_costs_only_the_damaged_record(spark, scratch):
    good = arc_file(1, [("http://h/1", "2001", HTTP + b"one")])
    cut = b"http://h/3 192.0.2.7 2003 text/html 900\n" + HTTP + b"cut off"
    data = good + b"http://h/2 192.0.2.7 never text/html 5\nhello\n" + cut
    records = convert(spark, scratch, {"a.arc": data, "empty.arc": b""})
    assert {r.url: bytes(r.payload) for r in records.where("type = 'response'").collect()} == {
        "http://h/1": b"one", "http://h/3": b"cut off"}


def test_no_records(spark, scratch):
    assert convert(spark, scratch, {"empty.arc": b""}).count() == 0
