"""Near-duplicate documents by SimHash, found through a Gray-order index.

Each text becomes a 64-bit fingerprint, and the distinct fingerprints an index of nodes.
A node stands for neighbours in Gray order and holds the bits they all share.  Two
subtrees are compared only while the shared bits of their nodes differ in at most
`radius` places; each level adds bits to this sum and drops whole groups.

The top of the index is dealt over tasks: two fingerprints within `radius` bits agree on
all but `radius` of `blocks` bit blocks, so for every choice of agreeing blocks, each
pattern of their bits is a top node of its own.  The next level of very large ones is
made by Spark, as runs of the Gray order; all lower levels are made where members meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import connected_components, slices, stage
from meterdrop.sources.tables import read_table

SEED = 42
# Members of a run of the Gray order, children of a node, and pairs of nodes opened at once.
RUN = 1024
FANOUT = 8
PAIRS = 1 << 13
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text: bits set in over half its shingles' hashes.

    Words are runs without ASCII white space, lower-cased A-Z.  A text of fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id, fingerprint (its 64 bits as a signed long); a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            prints = [simhash(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())],
                                  names=["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(bits: Column) -> Column:
    """The position of a 64-bit pattern in Gray order, as a signed long."""
    return reduce(lambda b, s: b.bitwiseXOR(F.shiftrightunsigned(b, s)), (1, 2, 4, 8, 16, 32), bits)


def _bucket_masks(radius: int, blocks: int) -> list[int]:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _levels(group: np.ndarray, bits: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Nodes of every level from the members up: first child, ones and any of their bits.

    A node has up to FANOUT neighbours of one group below it; at the top, each group
    is a single node.
    """
    levels = [(np.arange(len(bits)), bits, bits)]
    while True:
        first = np.searchsorted(group, group)
        starts = np.flatnonzero((np.arange(len(group)) - first) % FANOUT == 0)
        if len(starts) == len(group):
            return levels
        _, ones, any_ = levels[-1]
        levels.append((starts, np.bitwise_and.reduceat(ones, starts),
                       np.bitwise_or.reduceat(any_, starts)))
        group = group[starts]


def _near_pairs(levels: list[tuple[np.ndarray, ...]], radius: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members of one group within `radius` bits, found from the top down."""
    step = np.arange(FANOUT)
    top = np.arange(len(levels[-1][0]))
    open_pairs = [(len(levels) - 1, top, top)]
    while open_pairs:
        level, a, b = open_pairs.pop()
        if level == 0:
            yield a, b
            continue
        if len(a) > PAIRS:
            open_pairs += [(level, a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS)]
            continue
        starts = levels[level][0]
        _, ones, any_ = levels[level - 1]
        ends = np.append(starts[1:], len(ones))
        left, right = starts[a][:, None, None] + step[:, None], starts[b][:, None, None] + step
        inside = (left < ends[a][:, None, None]) & (right < ends[b][:, None, None])
        # Pairs within one node count too, but no member is paired with itself.
        inside &= left < right if level == 1 else left <= right
        pair, i, j = np.nonzero(inside)
        left, right = starts[a[pair]] + i, starts[b[pair]] + j
        shared = ~(ones[left] ^ any_[left]) & ~(ones[right] ^ any_[right])
        near = np.bitwise_count((ones[left] ^ ones[right]) & shared) <= radius
        open_pairs.append((level - 1, left[near], right[near]))


def _join_groups(radius: int):
    """Ties the members of each group that lie within `radius` bits, by a spanning forest."""

    def tie(group: np.ndarray, bits: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        root = np.arange(len(bits))
        for a, b in _near_pairs(_levels(group, bits.view(np.uint64)), radius):
            while len(a):
                a, b = root[a], root[b]
                a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
                np.minimum.at(root, a, b)
                while (root[root] != root).any():
                    root = root[root]
        tied = root != np.arange(len(bits))
        return pa.record_batch([node[tied], node[root[tied]]], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3
        for batch in batches:
            kept = [np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns)]
            cut = np.searchsorted(kept[0], kept[0][-1]) if len(kept[0]) else 0
            if cut:
                yield tie(*(k[:cut] for k in kept))
                kept = [k[cut:] for k in kept]
        if len(kept[0]):
            yield tie(*kept)

    return run


def blocks_for(count: int, radius: int) -> int:
    """The fewest blocks whose patterns hold about RUN / 8 of `count` fingerprints or less."""
    blocks = radius + 1
    while count > RUN // 8 << 64 * (blocks - radius) // blocks:
        blocks += 1
    return blocks


def near_links(prints: DataFrame, radius: int = 4, blocks: int | None = None) -> DataFrame:
    """Links a, b that connect all nodes whose fingerprints differ in at most `radius` bits.

    prints holds one row per distinct fingerprint with its node.  Not every near
    pair is listed, but near nodes are always connected.  More blocks make smaller
    top nodes and more copies of each row; by default their number follows that of rows.
    """
    blocks = blocks or blocks_for(prints.count(), radius)
    masks = F.array(*(F.lit(m) for m in _bucket_masks(radius, blocks)))
    dealt = prints.select("node", "fingerprint", F.posexplode(masks).alias("t", "mask")).select(
        "node", "fingerprint", F.xxhash64("t", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .alias("bucket"), gray_rank(F.col("fingerprint")).alias("rank"))
    large = stage(dealt.groupBy("bucket").count().where(F.col("count") > RUN), "buckets")
    small = dealt.join(large, "bucket", "left_anti").select(
        F.col("bucket").alias("pair"), "fingerprint", "node", "rank")

    members = dealt.join(large, "bucket")
    most = large.agg(F.max("count")).first()[0] or 0
    parts = most // RUN + 2
    cuts = members.groupBy("bucket").agg(
        F.percentile_approx("rank", [i / parts for i in range(1, parts)], 10 * parts).alias("cuts"),
        F.expr(f"greatest(1, int({parts} * {RUN} / count(*)))").alias("every"))
    run = "size(filter(cuts, (c, i) -> c < rank and (i + 1) % every = 0))"
    members = stage(members.join(cuts, "bucket").select(
        "bucket", "fingerprint", "node", "rank", F.expr(run).alias("run")), "runs")
    upper = members.groupBy("bucket", "run").agg(
        F.bit_and("fingerprint").alias("ones"), F.bit_or("fingerprint").alias("any"))
    one, two = upper.alias("one"), upper.alias("two")
    shared = "~(one.ones ^ one.any) & ~(two.ones ^ two.any)"
    pairs = one.join(two, F.expr(
        f"one.bucket = two.bucket and one.run <= two.run"
        f" and bit_count((one.ones ^ two.ones) & {shared}) <= {radius}"))
    sides = pairs.select(
        F.col("one.bucket").alias("bucket"),
        F.xxhash64("one.bucket", "one.run", "two.run").alias("pair"),
        F.explode(F.array_distinct(F.array("one.run", "two.run"))).alias("run"))
    compared = members.join(sides, ["bucket", "run"]).select("pair", "fingerprint", "node", "rank")
    groups = small.union(compared).repartition("pair").sortWithinPartitions("pair", "rank")
    return groups.select("pair", "fingerprint", "node").mapInArrow(
        _join_groups(radius), "a long, b long")


def near_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                blocks: int | None = None) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id: the smallest doc_id reachable
    over fingerprints that differ in at most `radius` bits, the document's own included.

    Null texts count as empty; documents without words share fingerprint zero.
    Rows that repeat a doc_id are each reported.  A row without doc_id takes its
    group's id, which is null when no member has one.  No rows give no rows.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    groups = connected_components(
        near_links(classes.where("node is not null"), radius, blocks))
    named = classes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents: 4-word shingles, 4 bits."""
    return near_groups(read_table(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of one with a smaller doc_id.

    Rows repeating a doc_id count once; rows without doc_id are all kept.
    """
    leaders = near_groups(docs.where("doc_id is not null")).where(
        "doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(leaders, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))
