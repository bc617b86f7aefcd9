"""Fingerprints against a plain vote, and the search against all pairs."""

import hashlib
import random

from meterdrop.llm import fingerprints as fp


def test_edited_texts_and_likeness(spark):
    rnd = random.Random(2)
    texts = {i * 3: " ".join("".join(rnd.choices("abcdeé", k=rnd.randrange(1, 12)))
                             for _ in range(rnd.choice([3, 200]))) for i in range(20)}
    texts |= {1: None, 2: "", 4: "\t\n", 90: texts[0]}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(None, "abcdef ghijkl", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in fp.edit_likeness(docs).collect()}
    assert len(got) == len(rows)
    order = sorted(texts, reverse=True)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, other = texts[doc_id] or "", texts[following] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        row, after = got[doc_id], got[following]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        equal = 128 - bin(int(row.fingerprint, 16) ^ int(after.fingerprint, 16)).count("1")
        assert row.near_next == equal / 128
    assert got[0].fingerprint == got[90].fingerprint and got[None].near_next is None
    long = [got[i] for i in texts if len(texts[i] or "") > 500]
    assert sum(r.near_edited for r in long) > sum(r.near_next for r in long) + 0.15 * len(long)
    assert fp.edit_likeness(docs.limit(0)).count() == 0


def test_bits_follow_the_weighted_vote(spark):
    text = "longerword ab cd mid mid"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = fp.simhash(docs, "doc_id").first()
    hashes = spark.sql("select w, xxhash64(w) h, xxhash64(w, 1) l from values"
                       " ('longerword'), ('mid') as t(w)").collect()
    weight = {"longerword": 8, "mid": 2}
    for part in ("h", "l"):
        want = sum(1 << b for b in range(64)
                   if 2 * sum(weight[r.w] for r in hashes if r[part] >> b & 1) > 10)
        assert {"h": got.high, "l": got.low}[part] % (1 << 64) == want


def test_search_finds_all_within_radius(spark):
    rnd = random.Random(9)
    prints = []
    for _ in range(30):
        base = rnd.getrandbits(128)
        for _ in range(6):
            flips = sum(1 << b for b in rnd.sample(range(128), rnd.randrange(10)))
            prints.append(base ^ flips)

    def signed(v):
        return v - (1 << 64) if v >> 63 else v

    rows = [(i, signed(p >> 64), signed(p & (1 << 64) - 1)) for i, p in enumerate(prints)]
    table = spark.createDataFrame(rows, "doc_id long, high long, low long")
    got = {tuple(r) for r in fp.within_radius(table.where("doc_id % 5 = 0"), table).collect()}
    want = {(i, j, bin(a ^ b).count("1")) for i, a in enumerate(prints) if i % 5 == 0
            for j, b in enumerate(prints)}
    assert got == {w for w in want if w[2] <= 6}


def test_near_documents_are_counted_with_their_copies(spark):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefgh", k=8)) for _ in range(600)]
    rows = [(i, " ".join(words if i % 3 else [*words[:-1], f"other{i % 7}"])) for i in range(90, 150)]
    rows += [(200, "a text like no other one"), (300, None), (301, ""), (None, " ".join(words))]
    got = fp.edit_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = [int(r.fingerprint, 16) for r in got]
    for r in got:
        near = sum(bin(p ^ int(r.fingerprint, 16)).count("1") <= 6 for p in prints) - 1
        assert r.near_documents == (near if r.doc_id is not None and r.doc_id % 100 == 0 else None)
    counts = {r.doc_id: r.near_documents for r in got}
    assert counts[100] >= 40 and counts[200] == 0 and counts[300] == 1


def test_no_table_of_documents_is_broadcast(spark, capsys):
    docs = spark.createDataFrame([(i, f"word{i} other") for i in range(100, 120)], "doc_id long, text string")
    got = fp.edit_likeness(docs)
    assert got.count() == 20
    got.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
