"""Text quality: random-indexing word vectors and a small calibrated network.

Every word has a fixed sparse index vector.  Its word vector adds up the index
vectors of its neighbours over the whole corpus, next to its own.  A document is
the mean of its words' vectors, common words counting less, and a two-layer
network turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import slices
from meterdrop.sources.tables import read_table

SLOTS = 1 << 14        # words share this many vectors, dealt by hash
WIDTH = 32
TRAIN_ROWS = 20_000    # labelled rows that the network is fitted on
FOLDS = 5
GOOD = 0.3
_WORDS = re.compile(rb"[A-Za-z\x80-\xff]+|[^A-Za-z\x80-\xff\s]+")


def _slots(text: bytes) -> np.ndarray:
    """The vector slot of every word or run of other characters."""
    words = _WORDS.findall(text)
    return np.fromiter(map(crc32, words), np.uint32, len(words)).astype(np.int64) % SLOTS


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Four places per slot, and the signs that stand there; all else is zero."""
    draw = np.random.default_rng(17)
    return draw.integers(0, WIDTH, (SLOTS, 4)), draw.choice([-1, 1], (SLOTS, 4))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector per slot, weighted by rarity, from all documents.

    Tasks add up neighbours in a table of fixed size; Spark sums the tables by
    blocks of slots.
    """

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros(SLOTS * (WIDTH + 1))

        def add(slots: np.ndarray, opens: np.ndarray) -> None:
            both = ~opens[1:]
            left, right = slots[:-1][both], slots[1:][both]
            for word, other in ((left, right), (right, left)):
                for i in range(4):
                    total[:] += np.bincount(word * (WIDTH + 1) + places[other, i],
                                            weights=signs[other, i], minlength=len(total))
            total[WIDTH::WIDTH + 1] += np.bincount(slots, minlength=SLOTS)

        held, n = [], 0
        for text in chain.from_iterable(b.column(0).to_pylist() for b in slices(batches)):
            slots = _slots(text or b"")
            opens = np.zeros(len(slots), bool)
            opens[:1] = True
            held.append((slots, opens))
            n += len(slots)
            if n > 1_000_000:
                add(*map(np.concatenate, zip(*held)))
                held, n = [], 0
        if n:
            add(*map(np.concatenate, zip(*held)))
        blocks = total.astype(np.float32).reshape(64, -1)
        if total.any():
            part = TaskContext.get().partitionId() // 64 % 1024
            yield pa.record_batch([pa.array(range(64), pa.int64()), pa.array([part] * 64, pa.int64()),
                                   pa.array([b.tobytes() for b in blocks], pa.binary())],
                                  names=["block", "part", "sums"])

    def merge(kind: type) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def run(group: pd.DataFrame) -> pd.DataFrame:
            total = np.zeros(SLOTS * (WIDTH + 1) // 64)
            for sums in group["sums"]:
                total += np.frombuffer(sums, kind)
            return group[:1].assign(sums=[total.tobytes()])
        return run

    # In two steps, so that with a million tasks a group holds about a thousand blocks.
    schema = "block long, part long, sums binary"
    blocks = docs.select(F.col("text").cast("binary")).mapInArrow(gather, schema).groupBy(
        "block", "part").applyInPandas(merge(np.float32), schema).groupBy(
        "block").applyInPandas(merge(np.float64), schema).collect()
    table = np.zeros((64, SLOTS * (WIDTH + 1) // 64))
    for row in blocks:
        table[row.block] = np.frombuffer(row.sums)
    table = table.reshape(SLOTS, WIDTH + 1)
    places, signs = index_vectors()
    own = np.zeros((SLOTS, WIDTH))
    np.add.at(own, (np.arange(SLOTS)[:, None], places), signs)
    near, counts = table[:, :WIDTH], table[:, WIDTH]
    near = near / np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
    rarity = 1e-2 / (1e-2 + counts / max(1.0, counts.sum()))
    return ((own / 2 + near) * rarity[:, None]).astype(np.float32)


def pooled(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for one without words."""
    out = np.zeros((len(texts), WIDTH))
    for i, text in enumerate(texts):
        slots = _slots(text or b"")
        if len(slots) > SLOTS:
            out[i] = np.bincount(slots, minlength=SLOTS) @ vectors / len(slots)
        elif len(slots):
            out[i] = vectors[slots].mean(axis=0)
    return out


@dataclass
class Network:
    """Input scaling, two layers and the temperature of the logits."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((x - self.mean) / self.scale @ w + b) @ v + c

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500) -> Network:
    """Fitted with Adam on four fifths of the rows, calibrated on the others."""
    draw = np.random.default_rng(5)
    net = Network(x.mean(0), x.std(0) + 1e-6,
                  [draw.normal(size=(x.shape[1], hidden)) / 6, np.zeros(hidden),
                   draw.normal(size=hidden) / 6, np.zeros(1)])
    fit = np.arange(len(x)) % 5 != 0 if len(x) >= 50 else np.ones(len(x), bool)
    inputs = (x - net.mean) / net.scale
    moment, square = ([np.zeros_like(p) for p in net.layers] for _ in range(2))
    rows = np.flatnonzero(fit)
    for step in range(1, steps + 1):
        at = draw.choice(rows, min(512, len(rows)), replace=False)
        w, b, v, c = net.layers
        inner = np.tanh(inputs[at] @ w + b)
        off = (1 / (1 + np.exp(-np.clip(inner @ v + c, -50, 50))) - y[at]) / len(at)
        back = np.outer(off, v) * (1 - inner ** 2)
        slopes = [inputs[at].T @ back + 1e-4 * w, back.sum(0), inner.T @ off + 1e-4 * v,
                  off.sum(keepdims=True)]
        for p, g, m, s in zip(net.layers, slopes, moment, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.01 * m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    check = ~fit if (~fit).any() else fit
    heats = np.geomspace(0.25, 8, 60)
    logits = net.logits(x[check])

    def loss(heat: float) -> float:
        return np.logaddexp(0, -np.where(y[check] > 0, 1, -1) * logits / heat).mean()

    net.temperature = float(min(heats, key=loss))
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing; false without doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


@dataclass
class Classifier:
    vectors: np.ndarray
    network: Network

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return self.network.scores(pooled(texts, self.vectors))


def fit_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Word vectors of all documents, and a network fitted on at most TRAIN_ROWS
    labelled ones that are not held out, taken in hash order.

    Labels repeating a doc_id count once, with the lowest quality.  Without any
    label every score is one half.
    """
    vectors = word_vectors(docs)
    chosen = labels.select(F.col("doc_id").cast("long").alias("labelled"), "quality").where(
        F.col("quality").isNotNull() & F.col("labelled").isNotNull()
        & ~held_out(F.col("labelled"))).groupBy("labelled").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(TRAIN_ROWS)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = pooled(batch.column(2).to_pylist(), shared.value)
            yield pa.record_batch([batch.column(0), batch.column(1),
                                   pa.array([r.tobytes() for r in x], pa.binary())],
                                  names=["doc_id", "quality", "x"])

    # At most TRAIN_ROWS ids and labels are sent to the executors.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select(
        "labelled", F.col("quality").cast("long"), F.col("text").cast("binary")).mapInArrow(
        features, "doc_id long, quality long, x binary").toPandas().sort_values(["doc_id", "x"])
    x = np.frombuffer(b"".join(rows["x"]), float).reshape(-1, WIDTH)
    if not len(x):
        return Classifier(vectors, Network(np.zeros(WIDTH), np.ones(WIDTH), [
            np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]))
    return Classifier(vectors, train_network(x, rows["quality"].to_numpy(float)))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from GOOD on) of every document.

    Only the text is scored.  Null and empty texts get the score of a text without
    words; rows repeating a doc_id, or without one, are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_classifier(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            scores = shared.value.scores(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score GOOD or more, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_classifier(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            scores = shared.value.scores(batch.column("text").cast(pa.binary()).to_pylist())
            yield batch.filter(pa.array(scores >= GOOD))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from the table of labels."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
