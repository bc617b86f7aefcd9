"""Ranked lexical search of all documents for a set of query texts.

One scan counts, per document, the terms that occur in any query.  Every task then
searches the documents it reads, a segment at a time.  For a query, short posting
lists are summed term by term into accumulators.  These act as one more list with a
known largest score, next to the long lists, which are walked document by document:
lists that together cannot reach the last place are only looked up for documents
that still can, and skipped otherwise.  The best of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import slices, stage
from meterdrop.sources.tables import read_table

BLOCK_TERMS = 500_000       # query terms searched for at a time
SEGMENT_POSTINGS = 4_000_000
RANGE = 4096                # documents between two looks at the last place
SHORT = 16                  # a short list holds at most one in so many documents
_DIGITS_LETTERS = {*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)}
_FOLD = bytes(b if b in _DIGITS_LETTERS else 32 for b in range(256)).lower()
_NONE = np.empty(0, np.int64)

POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"

# The ten best documents of each benchmark item.
BENCHMARK_RANKING = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
totals AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM sizes),
postings AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, n_docs),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) //
        (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class Best:
    """The highest scores so far, equal ones by doc_id."""

    places: int
    scores: np.ndarray = field(default_factory=_NONE.copy)
    docs: np.ndarray = field(default_factory=_NONE.copy)

    def bar(self) -> int:
        """The least score that can still matter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.places else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.bar()
        docs, scores = np.append(self.docs, docs[good]), np.append(self.scores, scores[good])
        order = np.lexsort((docs, -scores))[:self.places]
        self.docs, self.scores = docs[order], scores[order]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list of documents in order, with the sum of their scores."""
    docs = np.concatenate([_NONE, *(d for d, _ in lists)])
    scores = np.concatenate([_NONE, *(s for _, s in lists)])
    if len(lists) < 2:
        return docs, scores
    order = np.argsort(docs, kind="stable")
    docs, scores = docs[order], scores[order]
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    return docs[first], np.add.reduceat(scores, first)


class Segment:
    """Posting lists of some documents: for each term, the documents' places and scores."""

    def __init__(self, doc_ids: np.ndarray, places: np.ndarray, terms: np.ndarray,
                 scores: np.ndarray, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.doc_ids, self.places, self.scores = doc_ids, places[order], scores[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, terms: list[int], best: Best) -> None:
        """Puts this segment's documents in their places among the best."""
        found = [(self.places[a:b], self.scores[a:b])
                 for a, b in ((self.starts[t], self.starts[t + 1]) for t in terms) if b > a]
        limit = len(self.doc_ids) // SHORT
        lists = [p for p in found if len(p[0]) > limit]
        accumulators = _summed([p for p in found if len(p[0]) <= limit])
        lists += [accumulators] if len(accumulators[0]) else []
        lists.sort(key=lambda p: p[1].max())
        # What the first i lists can add to a document, at most.
        reach = np.cumsum([0, *(p[1].max() for p in lists)])
        edges = np.arange(0, len(self.doc_ids) + RANGE, RANGE)
        cuts = [np.searchsorted(p[0], edges) for p in lists]
        for i in range(len(edges) - 1):
            bar = best.bar()
            optional = int(np.searchsorted(reach, bar)) - 1
            if optional == len(lists):
                return
            docs, sums = _summed([(d[c[i]:c[i + 1]], s[c[i]:c[i + 1]])
                                  for (d, s), c in zip(lists[optional:], cuts[optional:])])
            for j in reversed(range(optional)):
                able = sums + reach[j + 1] >= bar
                docs, sums = docs[able], sums[able]
                if not len(docs):
                    break
                at = np.searchsorted(lists[j][0], docs)
                at[at == len(lists[j][0])] = 0
                sums = sums + np.where(lists[j][0][at] == docs, lists[j][1][at], 0)
            best.add(self.doc_ids[docs], sums)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms with repeats), and how often each term of the vocabulary occurs.

    Documents without any term are left out.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if words := terms_of(text):
                    known = Counter(map(vocabulary.get, words))
                    known.pop(None, None)
                    rows.append((doc_id, len(words), list(known), list(known.values())))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                      schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, POSTINGS)


def _segments(batches: Iterable[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int
              ) -> Iterator[Segment]:
    """The posting lists of a task's documents, so many postings at a time."""
    held, size = [], 0

    def build() -> Segment:
        doc_ids, lengths, each, terms, counts = (np.concatenate(c) for c in zip(*held))
        places = np.repeat(np.arange(len(doc_ids)), each)
        damping = (10 + 90 * lengths * n_docs // n_terms)[places]
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping))
        return Segment(doc_ids, places, terms, scores, len(weights))

    for batch in batches:
        doc_ids, lengths, terms, counts = batch.columns
        held.append((doc_ids.to_numpy(), lengths.to_numpy(), terms.value_lengths().to_numpy(),
                     terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)))
        size += len(held[-1][3])
        if size >= SEGMENT_POSTINGS:
            yield build()
            held, size = [], 0
    if held:
        yield build()


def _search_block(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], places: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    postings = stage(count_terms(docs, vocabulary), "postings")
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
    # One number per query term, which BLOCK_TERMS bounds.
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                        for df in holders], np.int64)
    asked = [(item_id, [vocabulary[t] for t in terms]) for item_id, terms in items]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(places) for _ in asked]
        for segment in _segments(batches, weights, n_docs, n_terms):
            for found, (_, terms) in zip(best, asked):
                segment.search(terms, found)
        for i, (found, (item_id, _)) in enumerate(zip(best, asked)):
            size = len(found.docs)
            yield pa.record_batch(
                [pa.array([i] * size, pa.int64()), pa.array([item_id] * size, pa.int64()),
                 pa.array(found.docs), pa.array(found.scores)], names=["item", "item_id", "doc_id", "score"])

    found = postings.where("doc_id is not null").mapInArrow(
        run, "item long, item_id long, doc_id long, score long")
    rank = F.expr("row_number() over (partition by item order by score desc, doc_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= places).select(
        "item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, places: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each item's best documents.

    docs holds doc_id and text, items item_id and text.  A term weighs more the fewer
    documents hold it, and counts less the longer the document; only scores above 0
    rank, equal ones by doc_id.  Null texts have no terms.  Documents without a doc_id
    count in the statistics but are not ranked; rows repeating a doc_id, or an item_id,
    stand for themselves.  Items are read in blocks of at most BLOCK_TERMS terms (one
    item at least), and each block searches all documents.
    """
    blocks, size = [[]], 0
    results = []
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        terms = set(terms_of(text))
        if size and size + len(terms) > BLOCK_TERMS:
            results.append(_search_block(docs, blocks.pop(), places))
            blocks, size = [[]], 0
        blocks[-1].append((item_id, terms))
        size += len(terms)
    results.append(_search_block(docs, blocks.pop(), places))
    return reduce(DataFrame.union, results)


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
