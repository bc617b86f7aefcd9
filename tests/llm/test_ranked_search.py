"""The best documents of each query against scores of every pair, and against SQL."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from meterdrop.llm import ranked_search as rs

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def every_score(docs, items, places):
    texts = [(i, Counter(WORD.findall((t or "").translate(UPPER)))) for i, t in docs]
    texts = [(i, c) for i, c in texts if c]
    n_docs, n_terms = len(texts), sum(sum(c.values()) for _, c in texts)
    found = []
    for item_id, text in items:
        ranked = []
        for doc_id, counts in texts:
            damping = 10 + 90 * sum(counts.values()) * n_docs // n_terms
            score = 0
            for term in set(WORD.findall((text or "").translate(UPPER))):
                if tf := counts[term]:
                    df = sum(term in c for _, c in texts)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 8 * damping))
            if score and doc_id is not None:
                ranked.append((-score, doc_id))
        found += [(item_id, i, d, -s) for i, (s, d) in enumerate(sorted(ranked)[:places], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("span,short,block", [(4096, 16, 500_000), (7, 3, 500_000), (5, 1000, 9)])
def test_equals_every_score(spark, monkeypatch, span, short, block):
    monkeypatch.setattr(rs, "RANGE", span)
    monkeypatch.setattr(rs, "SHORT", short)
    monkeypatch.setattr(rs, "SEGMENT_POSTINGS", 900)
    monkeypatch.setattr(rs, "BLOCK_TERMS", block)
    rng = random.Random(3)
    words = ["Éa", "éa", "B2", "b2", "漢字"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return rng.choice([" ", "-", "\x00", "[\n"]).join(rng.choices(words, weights, k=n))

    docs = [(i, text(rng.randint(1, 40))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(30)]  # ties
    docs += [(5, docs[5][1]), (None, docs[5][1]), (900, None), (901, ""), (902, "... !"), (903, text(9000))]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "unheard"), (22, docs[5][1])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(3)
    found = rs.search(table, spark.createDataFrame(items, "item_id long, text string"), 6)
    assert sorted(map(tuple, found.collect()), key=str) == every_score(docs, items, 6)


def test_benchmark_ranking_equals_sql(spark, drop_dir):
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        path = os.path.join(drop_dir, f"{name}.parquet")
        tables.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    found = rs.benchmark_ranking(spark, drop_dir)
    assert set(map(tuple, found.collect())) == set(tables.execute(rs.BENCHMARK_RANKING).fetchall())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.search(docs.limit(0), items).count() == 0
    assert rs.search(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in rs.search(docs, items).collect()] == [1]
