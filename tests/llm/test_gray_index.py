"""Fingerprints and their groups against a plain computation over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from meterdrop.llm import gray_index

WORDS = [f"w{i}" for i in range(400)]


def slow_print(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= 4:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("run", [1024, 8])
def test_groups_equal_all_pairs(spark, monkeypatch, run):
    monkeypatch.setattr(gray_index, "RUN", run)
    rnd = random.Random(5)
    texts = [None, "", " \t\n", "One two", "one TWO", "É é x y z"]
    for _ in range(12):
        base = [rnd.choice(WORDS) for _ in range(rnd.choice([5, 80, 300]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(WORDS)
            texts.append(" ".join(copy))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in gray_index.near_groups(docs).collect()}
    prints = {i: slow_print(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == slow_groups(prints)


def test_nodes_find_all_near_pairs_and_prune():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    bits = np.unique(centres[rng.integers(0, 60, 900)] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)))
    bits = bits[np.argsort([gray_position(int(b)) for b in bits])]
    group = np.repeat([4, 7, 9], [1, 300, len(bits) - 301])
    levels = gray_index._levels(group, bits)
    assert len(levels[-1][0]) == 3
    found = [p for a, b in gray_index._near_pairs(levels, 4) for p in zip(a.tolist(), b.tolist())]
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    want = np.argwhere(np.triu(near & (group[:, None] == group), 1))
    assert len(found) == len(set(found)) and set(found) == set(map(tuple, want.tolist()))


def gray_position(bits):
    rank = 0
    while bits:
        rank ^= bits
        bits >>= 1
    return rank


def test_more_fingerprints_get_more_blocks():
    assert [gray_index.blocks_for(n, 4) for n in (0, 500_000, 10**7, 10**9)] == [5, 5, 6, 7]


def test_missing_ids_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "x y z")], schema)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in gray_index.near_groups(docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3)]
    kept = gray_index.keep_one_per_group(docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 3]
    assert gray_index.near_groups(docs.limit(0)).count() == 0
