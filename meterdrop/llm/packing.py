"""Packing tokenized examples into training sequences.

A sequence has room for so many tokens, segments and loss-bearing tokens, and
an example asks for some of each.  Among the examples that fit, the one whose
demand has the largest dot product with the room left goes in; when none fits,
the longest is cut to fill the sequence.  Every task packs the examples it
reads, a pool at a time, so nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import slices
from meterdrop.llm.tokens import ID, load_definition, tokenizer
from meterdrop.sources.tables import read_table

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "loss_tokens long, sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """Room of one sequence; pool is how many examples a task chooses among."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024
    pool: int = 512


class _Packer:
    """Packs the examples of one task.  An example is cut from its front, so what
    remains of it is a start and a length; its last `loss` tokens bear loss."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.examples: list[tuple] = []  # doc_id, ids, tokens, loss
        self.starts: list[int] = []
        self.demand = np.empty((limits.pool, 3))

    def add(self, doc_id: int | None, ids: bytes, loss: int) -> None:
        self.examples.append((doc_id, ids, len(ids) // 4, min(loss, len(ids) // 4)))
        self.starts.append(0)
        self.demand[len(self.starts) - 1] = len(ids) // 4, 1, self.examples[-1][3]

    def full(self) -> bool:
        return len(self.starts) >= self.limits.pool

    def _take(self, i: int, length: int) -> tuple:
        """Cuts `length` tokens off example i, which leaves the pool once used up."""
        doc_id, ids, tokens, loss = self.examples[i]
        start = self.starts[i]
        end = self.starts[i] = start + length
        bearing = max(0, end - max(start, tokens - loss))
        self.demand[i] = tokens - end, 1, min(loss, tokens - end)
        if end == tokens:
            last = len(self.starts) - 1
            self.demand[i] = self.demand[last]
            for kept in (self.examples, self.starts):
                kept[i] = kept[last]
                kept.pop()
        return doc_id, start, length, ids[4 * start:4 * end], tokens, bearing

    def _longest_cut(self, i: int, room: np.ndarray) -> int:
        _, _, tokens, loss = self.examples[i]
        before_loss = max(0, tokens - loss - self.starts[i])
        return int(min(room[0], before_loss + room[2], tokens - self.starts[i]))

    def pack(self, leave: int) -> Iterator[tuple]:
        """Pieces of full sequences while more than `leave` examples remain."""
        while len(self.starts) > leave:
            room, pieces = self.room.copy(), []
            while self.starts and room[0] and room[1]:
                demand = self.demand[:len(self.starts)]
                score = demand @ (room / self.room ** 2)
                score[(demand > room).any(axis=1)] = -1
                best = int(score.argmax())
                if score[best] < 0:
                    best = int(demand[:, 0].argmax())
                    if not self._longest_cut(best, room):
                        break
                piece = self._take(best, self._longest_cut(best, room))
                room -= (piece[2], 1, piece[5])
                pieces.append(piece)
            yield from self._place(pieces)

    def _place(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Lays pieces out; what does not fill a sequence is cut into powers of two."""
        left = sum(p[2] for p in pieces)
        size, offset = self.limits.tokens, 0
        if left < size:
            size = 1 << left.bit_length() - 1
        for doc_id, start, length, ids, tokens, loss in pieces:
            quiet = length - loss
            while length:
                part = min(length, size - offset)
                bears = max(0, part - quiet)
                yield (doc_id, start, part, ids[:4 * part], tokens, bears, self.sequence, offset)
                quiet = max(0, quiet - part)
                start, length, ids, offset, left = (
                    start + part, length - part, ids[4 * part:], offset + part, left - part)
                if offset == size:
                    self.sequence, offset = self.sequence + 1, 0
                    if 0 < left < size:
                        size = 1 << left.bit_length() - 1


def _pack_task(limits: Limits, encode: Callable[[pa.RecordBatch], Iterable[tuple]]):
    schema = pa.schema([(n, pa.binary() if t == "binary" else pa.int64())
                        for n, t in (c.split() for c in PIECES.split(", "))])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                               schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, TaskContext.get().partitionId() << 36)
        rows: list[tuple] = []
        for example in chain.from_iterable(map(encode, slices(batches))):
            packer.add(*example)
            if packer.full():
                rows.extend(packer.pack(limits.pool // 2))
            if len(rows) > 2000:
                yield batch_of(rows)
                rows = []
        rows.extend(packer.pack(0))
        if rows:
            yield batch_of(rows)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None,
                   limits: Limits = Limits()) -> DataFrame:
    """Pieces of whole documents: their ids, then id 0 as the end, all bearing loss.

    Gives doc_id, start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, loss_tokens, sequence_id and
    offset (position in the sequence, without gaps).  Sequences are full but for
    the last of a task, which is cut into powers of two.  A null text counts as
    empty; rows repeating a doc_id, or without one, are packed on their own.
    """
    definition = load_definition(tokenizer_path)

    def encode(batch: pa.RecordBatch) -> Iterator[tuple]:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer(definition).encode(texts)):
            ids += bytes(ID.itemsize)
            yield doc_id, ids, len(ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pack_task(limits, encode), PIECES)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """As pack_documents, for instruction data already in ids: doc_id, ids (binary)
    and loss_tokens, the number of ids at the end that bear loss.

    Null ids are an example without tokens, which takes no room and gives no piece;
    null loss_tokens means that none bears loss.
    """

    def encode(batch: pa.RecordBatch) -> Iterator[tuple]:
        return ((d, i, n or 0) for d, i, n in zip(*(c.to_pylist() for c in batch.columns)) if i)

    return examples.select(F.col("doc_id").cast("long"), "ids", F.col("loss_tokens").cast("long")
                           ).mapInArrow(_pack_task(limits, encode), PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None
                     ) -> DataFrame:
    """All documents in sequences of 1024 tokens, each piece with the crc32 of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "loss_tokens")
