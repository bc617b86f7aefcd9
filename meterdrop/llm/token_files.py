"""Token ids of a corpus in compact binary blocks, and back.

Documents are sorted by doc_id and written block by block.  Each block ranks
its own ids by frequency, so common ids take one byte, and can be decoded alone.
Ranks lie in a data stream of 1 to 4 bytes each; a separate control stream holds
the lengths, two bits each, four to a byte.  Decoding looks control bytes up in
a table and gathers all values of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import slices
from meterdrop.llm.tokens import ID, load_definition, tokenizer
from meterdrop.session import work_dir
from meterdrop.sources.tables import read_table

BLOCK_TOKENS = 2_000_000
BLOCKS = ("part int, block int, tokens_before long, n_tokens long, doc_ids binary, "
          "doc_tokens binary, ranked_ids binary, control binary, data binary")
# Value lengths that a control byte stands for, lowest two bits first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """ranked_ids, control and data of a block of unsigned 32-bit ids."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), ID)
    rank[order] = np.arange(len(order))
    values = rank[ids]
    extra = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    extra[:len(values)] = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:len(values), None]
    data = values.view(np.uint8).reshape(-1, 4)[used]
    return order.astype(ID).tobytes(), control.tobytes(), data.tobytes()


def decode_ids(n_tokens: int, ranked_ids: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ids that encode_ids was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n_tokens]
    starts = np.cumsum(lengths) - lengths
    stream = np.frombuffer(data + bytes(3), np.uint8)
    values = stream[starts].astype(ID)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        values[longer] |= stream[starts[longer] + byte].astype(ID) << 8 * byte
    return np.frombuffer(ranked_ids, ID)[values]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Write each whole text's ids and the end id 0, in ascending doc_id order.

    A null text counts as empty.  Rows without doc_id come first; rows repeating
    one stand side by side.  An empty table gives a folder without blocks.
    """
    definition = load_definition(tokenizer_path)
    schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (c.split() for c in BLOCKS.split(", "))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, before, held = TaskContext.get().partitionId(), 0, 0, []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(i for _, i in held), ID)
            doc_ids = pa.array([d for d, _ in held], pa.int64())
            row = [part, block, before, len(ids), pack_doc_ids(doc_ids),
                   np.array([len(i) // ID.itemsize for _, i in held], "<i8").tobytes(),
                   *encode_ids(ids)]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, schema)],
                                   schema=schema)

        tokens = 0
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer(definition).encode(texts)):
                held.append((doc_id, ids + bytes(ID.itemsize)))
                tokens += len(held[-1][1]) // ID.itemsize
                if tokens >= BLOCK_TOKENS:
                    yield flush()
                    block, before, tokens, held = block + 1, before + tokens, 0, []
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(path)


def pack_doc_ids(doc_ids: pa.Array) -> bytes:
    """Doc ids as an Arrow stream, which keeps missing ones."""
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([doc_ids], names=["doc_id"])
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian
    unsigned 32-bit, the end id included) of every document in the files."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ids = decode_ids(row["n_tokens"], row["ranked_ids"], row["control"], row["data"])
            counts = np.frombuffer(row["doc_tokens"], "<i8")
            ends = np.cumsum(counts)
            doc_ids = pa.ipc.open_stream(row["doc_ids"]).read_all().column(0).combine_chunks()
            starts, data = ends - counts, ids.tobytes()
            size = ID.itemsize
            yield pa.record_batch(
                [doc_ids, pa.array(starts + row["first"]), pa.array(counts),
                 pa.array([data[size * a:size * b] for a, b in zip(starts, ends)], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per written file, whose number the writing job bounds.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = parts.select("part", F.expr(
        "sum(tokens) over (order by part) - tokens").alias("earlier"))
    placed = blocks.join(F.broadcast(before), "part").withColumn(
        "first", F.col("earlier") + F.col("tokens_before")).drop("part", "block", "earlier",
                                                                 "tokens_before")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None
                         ) -> DataFrame:
    """Write all documents' token files, read them back, and digest each document's ids."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
