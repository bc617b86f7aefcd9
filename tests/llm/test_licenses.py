"""Licences of a small made-up source tree."""

import textwrap

from meterdrop.llm.license_templates import TEMPLATES, full_texts
from meterdrop.llm.licenses import find_licenses

GPL = TEMPLATES[5][1]


def test_headers_and_nearest_folder(spark):
    rows = [
        ("LICENSE", TEMPLATES[1][1] + " and so on"), ("a.py", "x = 1"), ("lib/b.py", None),
        ("lib/deep/COPYING.txt", GPL), ("lib/deep/c.py", ""), ("lib/deep/er/d.py", "text\nmore"),
        ("lib/deep/e.py", "# Licensed under CC BY-NC 4.0.\r\ncode"),
        ("lib/f.py", "This license plate says nothing of software"), (None, "x"), ("a.py", "x = 1"),
        ("lib/g.py", "// Licensed under the Apache License, Version 2.0\n" * 3),
    ]
    files = spark.createDataFrame([(*r, "clash") for r in rows], "path string, text string, license string")
    got = sorted((r.path or "", r.license, r.origin, r.license_folder)
                 for r in find_licenses(files).collect())
    assert got == sorted([
        ("LICENSE", "MIT", "header", None), ("a.py", "MIT", "folder", ""),
        ("a.py", "MIT", "folder", ""), ("lib/b.py", "MIT", "folder", ""),
        ("lib/deep/COPYING.txt", "GPL-3.0", "header", None),
        ("lib/deep/c.py", "GPL-3.0", "folder", "lib/deep"),
        ("lib/deep/er/d.py", "GPL-3.0", "folder", "lib/deep"),
        ("lib/deep/e.py", "CC-BY-NC-4.0", "header", None), ("lib/f.py", "MIT", "folder", ""),
        ("", None, None, None), ("lib/g.py", "Apache-2.0", "header", None)])
    assert find_licenses(files.limit(0)).count() == 0


def test_each_wording_is_its_own_licence(spark):
    files = spark.createDataFrame([(str(i), w) for i, (_, w) in enumerate(TEMPLATES)],
                                  "path string, text string")
    got = {int(r.path): r for r in find_licenses(files).collect()}
    assert [got[i].license for i in range(len(TEMPLATES))] == [name for name, _ in TEMPLATES]
    assert min(r.cosine for r in got.values()) > 0.999


def test_full_texts_and_wrapped_headers(spark):
    texts = dict(full_texts())
    rows = [(f"{name}/LICENSE", "Copyright 2020 A. Writer\n\n" + text) for name, text in texts.items()]
    rows += [(f"{name}/code.py", "x = 1") for name in texts]
    headers = [(name, words) for name, words in TEMPLATES if len(words) > 150]
    for i, (name, words) in enumerate(headers):
        wrapped = textwrap.wrap(words, 60)
        rows += [(f"{name}/{i}.py", "\n".join(f"# {line}" for line in wrapped) + "\nimport os"),
                 (f"{name}/{i}.c", "/*\n" + "\n".join(f" * {line}" for line in wrapped) + "\n */\nint x;")]
    rows += [(f"{name}/whole.c", "/*\n" + texts[name] + "\n*/\nint x;")
             for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib")]
    files = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: r for r in find_licenses(files).collect()}
    assert {p: r.license for p, r in got.items()} == {p: p.split("/")[0] for p, _ in rows}
    assert [p for p, r in got.items() if (r.origin == "folder") != p.endswith("code.py")] == []


def test_rows_without_path_or_sharing_one_keep_their_own_licence(spark):
    rows = [(None, TEMPLATES[1][1]), ("x/a", TEMPLATES[1][1]), ("x/a", "no terms"), ("x/a", None)]
    found = find_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert sorted((r.path or "", r.license or "") for r in found) == [
        ("", "MIT"), ("x/a", ""), ("x/a", ""), ("x/a", "MIT")]
