"""Packing, token files and mixing: exact round trips and stated limits."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterdrop.llm import mixing, packing, token_files
from meterdrop.llm.tokens import ID, WordCachedTokenizer, load_definition

# Made-up texts: runs of blanks, control strings and other odd characters.
ODD = ["a   b  \n c\n \n d ", "  x", " ", "", "a<|endoftext|>b <|endoftext|> c", "\x1c a\x85 b",
       "日本 語 テ", "I'm don't 12 3.4\t\tx \t y it. ß, Über.", "a" * 100 + " " + "b" * 100 + " c"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(load_definition())


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    long = [" ".join(rnd.choice(["the", "Erä.", "vaxo,", "12-3"]) for _ in range(n))
            for n in (1, 7, 40, 300, 3000, 900, 500, 2)]
    return [None, *ODD, *long]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, start string")


def test_cached_words_give_the_library_s_ids(library, texts):
    tokenizer = WordCachedTokenizer(load_definition(), max_words=5)
    for _ in range(2):
        got = tokenizer.encode([t or "" for t in texts])
        want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(g, ID).tolist() for g in got] == want


def test_pieces_rebuild_documents_and_fill_sequences(docs, library, texts):
    pieces = packing.pack_documents(docs, None, packing.Limits(pool=6)).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), ID).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert total <= 1024 and total & (total - 1) == 0


def test_all_limits_hold_for_instruction_data(spark):
    rnd = random.Random(4)
    rows = [(i, bytes(4 * n), rnd.randrange(n + 1)) for i, n in
            enumerate(rnd.choice([3, 20, 90, 400]) for _ in range(200))] + [(None, None, None)]
    limits = packing.Limits(tokens=256, segments=5, loss_tokens=100, pool=32)
    pieces = packing.pack_examples(
        spark.createDataFrame(rows, "doc_id long, ids binary, loss_tokens long"), limits).collect()
    assert sum(p.length for p in pieces) == sum(len(r[1] or b"") // 4 for r in rows)
    assert sum(p.loss_tokens for p in pieces) == sum(r[2] or 0 for r in rows)
    for sequence in {p.sequence_id for p in pieces}:
        own = [p for p in pieces if p.sequence_id == sequence]
        assert len(own) <= 5 and sum(p.loss_tokens for p in own) <= 100
        assert sum(p.length for p in own) <= 256


def test_token_files_round_trip(spark, docs, library, texts, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 300)
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs.union(docs.where("doc_id = 3").selectExpr(
        "cast(null as long)", "text", "start")), path)
    rows = token_files.read_token_files(spark, path).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(texts))]
    start = 0
    for row, text in zip(rows[1:], texts):
        start = start or rows[0].n_tokens
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], ID)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_long_ids_take_more_bytes():
    ids = np.random.default_rng(1).permutation(np.arange(70_001, dtype=ID).repeat(2))
    ranked, control, data = token_files.encode_ids(ids)
    assert (token_files.decode_ids(len(ids), ranked, control, data) == ids).all()
    assert len(data) == 2 * (256 + 2 * 65_280 + 3 * (70_001 - 65_536))


def test_mix_meets_targets(spark):
    rnd = random.Random(6)
    rows = [(i, "w " * rnd.choice([0, 1, 5, 60, 400]), rnd.choice(["a", "b", "b", "é", None]))
            for i in range(3000)] + [(None, None, "z"), (5, "w w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_documents(docs).collect()
    assert len(got) == len(rows)
    size = {}
    for _, text, source in rows:
        size[source] = size.get(source, 0) + len((text or "").split())
    order = [s for s in sorted(s for s in size if s is not None)] + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    left, free = 1.5 * sum(size.values()), set(order)
    while left > 1e-6:
        total = sum(weight[s] for s in free)
        target.update({s: target[s] + left * weight[s] / total for s in free})
        left = sum(max(0, target[s] - 2 * size[s]) for s in free)
        target.update({s: min(target[s], 2 * size[s]) for s in free})
        free = {s for s in free if target[s] < 2 * size[s]}
    for s in order:
        own = [r for r in got if r.source_size == size[s]]
        assert own[0].target == pytest.approx(target[s])
        assert sum(r.copies * r.size for r in own) == pytest.approx(target[s], rel=0.001, abs=3)
    assert all(0 <= r.copies <= 2 for r in got)
    again = mixing.mix_documents(docs.repartition(7)).collect()
    def key(r):
        return r.doc_id or -1, r.size, r.copies

    assert sorted(map(key, got)) == sorted(map(key, again))
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    assert mixing.repeat_documents(docs).columns == docs.columns


@pytest.mark.parametrize("wanted", [1.0, 1.3])
def test_mix_keeps_the_wanted_mean_size(spark, wanted):
    """Sources cut to a part of their size lose long and short documents alike."""
    rnd = random.Random(7)
    rows = [(i, "w " * rnd.choice([1, 5, 60, 400]), rnd.choice("aab")) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_documents(docs, weights=(1, 1), share=0.6, mean_size=wanted).collect()
    for source in {r.source_size for r in got}:
        own = [r for r in got if r.source_size == source]
        words, taken = sum(r.size * r.copies for r in own), sum(r.copies for r in own)
        assert words == pytest.approx(own[0].target, rel=0.01)
        assert words / taken == pytest.approx(wanted * source / len(own), rel=0.05)
        if wanted == 1:
            rates = [np.mean([r.copies for r in own if r.size == size]) for size in (1, 5, 60, 400)]
            assert max(rates) < 1.15 * min(rates)


def test_repeating_keeps_columns_with_clashing_names(spark):
    rows = [(i, "a b c", "s", i, i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken_id long, copies_taken long")
    found = mixing.repeat_documents(docs)
    assert found.columns == docs.columns
    assert 25 <= found.count() <= 35 and found.where("taken_id != doc_id").count() == 0


def test_mix_prefers_longer_documents(spark):
    rnd = random.Random(8)
    rows = [(i, "w " * rnd.choice([5, 60, 400]), rnd.choice("aab")) for i in range(6000)]
    got = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                               weights=(1, 1), share=0.6).collect()
    for source in {r.source_size for r in got}:
        own = [r for r in got if r.source_size == source]
        words, taken = sum(r.size * r.copies for r in own), sum(r.copies for r in own)
        assert words == pytest.approx(own[0].target, rel=0.01)
        assert words / taken == pytest.approx(1.1 * source / len(own), rel=0.04)
