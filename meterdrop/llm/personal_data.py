"""Personal data in texts: fixed patterns, extended by a skip-chain random field.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  The
field then labels every token that holds a digit or an at sign.  Neighbouring
tokens share a potential, and so do distant tokens that repeat or resemble each
other, such as one number written in two ways; loopy message passing makes the
labels of a document agree.  Found patterns are evidence, and tokens that it
carries over to become further spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import slices
from meterdrop.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, pattern: boolean>>"
FIT_DOCUMENTS = 4000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin at the first digit of a run, which the look-behind states
# so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_MARKED = re.compile(r"[0-9@]\S*")
# A group of a longer number, and what may stand between two groups.
_GROUP = re.compile(r"[0-9][0-9().+/-]*")
_GAP = re.compile(r"[ \u00a0().-]{1,3}")
_EDGES = ".,;:!?\"'()[]{}<>|*#$%&="


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def _luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return sum(map(int, digits[-1::-2] + doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """start, kind (its place in KINDS) and end of every pattern match, in order.

    Matches are leftmost and do not overlap within a kind.  One that fails its
    check (parts over 255, wrong number of digits, wrong check digit) is dropped.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
               for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _features(token: str, digits: str) -> int:
    """A token's shape as bits."""
    n = len(digits)
    tests = ("@" in token, "." in token.partition("@")[2], token.count(".") >= 3, "+" in token,
             "(" in token, "-" in token, any(map(str.isalpha, token)), token.isdecimal(),
             n == 0, 1 <= n <= 3, 4 <= n <= 6, 7 <= n <= 9, 10 <= n <= 13, 14 <= n <= 19, n > 19,
             token.isalnum())
    return sum(1 << i for i, t in enumerate(tests) if t)


FEATURES = 16


@dataclass
class _Graph:
    """Tokens of several documents, with links between neighbours and look-alikes."""

    places: list[tuple[int, int, int]]
    shapes: np.ndarray
    known: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def _tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """start, end, label and digits of each token; the groups of a found number are one."""
    tokens, at, last = [], 0, None
    for m in _MARKED.finditer(text):
        start, end = m.span()
        while start and not text[start - 1].isspace():
            start -= 1
        while start < end and text[start] in _EDGES:
            start += 1
        while end > start and text[end - 1] in _EDGES:
            end -= 1
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        span = next((s for s in spans[at:at + 4] if s[0] < end and s[2] > start), None)
        number = span is not None and span[1] >= 2
        if number and span is last:
            tokens[-1] = (tokens[-1][0], end, *tokens[-1][2:])
        else:
            tokens.append((start, end, span[1] + 1 if span else 0, _NOT_DIGIT.sub(
                "", text[span[0]:span[2]] if number else text[start:end])))
        last = span
    return tokens


def _join_groups(text: str, tokens: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """The same tokens, with neighbouring digit groups made one where they repeat the
    last digits of a found number."""
    found = {t[3][-7:]: t[3] for t in tokens if t[2] > 2 and len(t[3]) >= 7}
    if not found:
        return tokens
    joined, first = [], 0
    for token in tokens:
        start, end, label, digits = token
        group = not label and _GROUP.fullmatch(text, start, end)
        if not group or first == len(joined) or not _GAP.fullmatch(text, joined[-1][1], start):
            first = len(joined) + (not group)
        joined.append(token)
        if not group:
            continue
        # A number has at most 19 digits, so no more groups than that can belong to it.
        run = joined[max(first, len(joined) - 19):]
        tail = "".join(t[3] for t in run)
        known = found.get(tail[-7:])
        if not known or len(run) == 1:
            continue
        same = next((i for i, (a, b) in enumerate(zip(reversed(tail), reversed(known))) if a != b),
                    min(len(tail), len(known)))
        count = held = 0
        while held < same:
            more = run[-1 - count][3]
            # A group that agrees in part belongs to it for want of digits, or if the rest are
            # zeros, as dialled before national numbers.
            if held + len(more) > same and held >= 7 and more[:held + len(more) - same].strip("0"):
                break
            held += len(more)
            count += 1
        joined[-count:] = [(run[-count][0], end, 0, tail[-held:])]
        first = len(joined)
    return joined


def _graph(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> _Graph:
    places, shapes, known, near, alike = [], [], [], [], []
    for doc, text in enumerate(texts):
        last_seen: dict[str, int] = {}
        for start, end, label, digits in _join_groups(text, _tokens(text, spans[doc])):
            token = text[start:end]
            node = len(places)
            if places and places[-1][0] == doc and start - places[-1][2] <= 4:
                near.append((node - 1, node))
            # Short numbers recur by chance; addresses and long numbers do not.
            key = token.lower() if "@" in token else digits[-7:]
            if len(key) >= 7:
                if key in last_seen:
                    alike.append((last_seen[key], node))
                last_seen[key] = node
            places.append((doc, start, end))
            shapes.append(_features(token, digits))
            known.append(label)
    pairs = [np.array(p, np.int64).reshape(-1, 2) for p in (near, alike)]
    return _Graph(places, np.array(shapes, np.int64), np.array(known, np.int64), *pairs)


@dataclass
class Field:
    """Log potentials: label by shape, and label by label for both kinds of link."""

    shape: np.ndarray
    bias: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    def labels(self, graph: _Graph, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest label of each token and its probability."""
        bits = (graph.shapes[:, None] >> np.arange(FEATURES) & 1).astype(float)
        own = bits @ self.shape + self.bias
        own[graph.known > 0] = -30
        own[np.arange(len(own)), graph.known] += np.where(graph.known > 0, 60, 0)
        links = np.concatenate([graph.near, graph.alike])
        tables = np.concatenate([np.repeat(self.near[None], len(graph.near), 0),
                                 np.repeat(self.alike[None], len(graph.alike), 0)])
        source = np.concatenate([links[:, 0], links[:, 1]])
        target = np.concatenate([links[:, 1], links[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        sent = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(rounds if len(links) else 0):
            told = (belief[source] - sent[back])[:, :, None] + tables
            top = told.max(1)
            new = top + np.log(np.exp(told - top[:, None]).sum(1))
            sent = 0.5 * sent + 0.5 * (new - new.max(1, keepdims=True))
            belief = own.copy()
            np.add.at(belief, target, sent)
        chance = np.exp(belief - belief.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        return chance.argmax(1), chance.max(1)


def _affinity(pairs: Counter, labels: int) -> np.ndarray:
    """How much likelier two labels meet than by chance, in logs."""
    counts = np.full((labels, labels), 0.5)
    for (a, b), n in pairs.items():
        counts[a, b] += n / 2
        counts[b, a] += n / 2
    share = counts / counts.sum()
    return np.clip(np.log(share / np.outer(share.sum(1), share.sum(0))), -4, 4)


def fit_field(docs: DataFrame) -> Field:
    """Potentials learnt piece by piece, with pattern matches as the labels.

    The patterns' silence about a token that resembles a match says nothing, so
    such tokens and links are left out.  At most about FIT_DOCUMENTS documents are
    used, taken by a hash of id and whole text; Spark counts shapes and label pairs, and
    only the counts come back.
    """
    every = max(1, docs.count() // FIT_DOCUMENTS)
    picked = docs.where("text is not null").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(0).to_pylist()
            graph = _graph(texts, [pattern_spans(t) for t in texts])
            ends = graph.known[graph.alike]
            open_links = (ends > 0).sum(axis=1) == 1
            told = np.ones(len(graph.known), bool)
            told[graph.alike[open_links][ends[open_links] == 0]] = False
            seen = Counter((0, s, k) for s, k in zip(graph.shapes[told].tolist(),
                                                     graph.known[told].tolist()))
            for kind, links in ((1, graph.near), (2, graph.alike[~open_links])):
                seen.update((kind, a, b) for a, b in graph.known[links].tolist())
            yield pa.record_batch([pa.array(c, pa.int64()) for c in
                                   zip(*((*k, n) for k, n in seen.items()))] if seen else
                                  [pa.array([], pa.int64())] * 4, names=["kind", "a", "b", "n"])

    rows = picked.select("text").mapInArrow(count, "kind long, a long, b long, n long").groupBy(
        "kind", "a", "b").agg(F.sum("n")).orderBy("kind", "a", "b").collect()
    labels = len(KINDS) + 1
    shapes = np.array([r[1] for r in rows if r[0] == 0], np.int64)
    truth = np.eye(labels)[[r[2] for r in rows if r[0] == 0]].reshape(-1, labels)
    times = np.array([r[3] for r in rows if r[0] == 0], float)
    times /= max(1.0, times.sum())
    bits = (shapes[:, None] >> np.arange(FEATURES) & 1).astype(float)
    shape, bias = np.zeros((FEATURES, labels)), np.zeros(labels)
    bias[0] = 2.0
    for _ in range(800):
        guess = bits @ shape + bias
        guess = np.exp(guess - guess.max(1, keepdims=True))
        off = (guess / guess.sum(1, keepdims=True) - truth) * times[:, None]
        shape -= 2.0 * (bits.T @ off + 1e-4 * shape)
        bias -= 2.0 * off.sum(0)
    pairs = [Counter({(r[1], r[2]): r[3] for r in rows if r[0] == kind}) for kind in (1, 2)]
    return Field(shape, bias, *(_affinity(p, labels) for p in pairs))


def find_spans(texts: list[str], field: Field, least: float = 0.8) -> list[list[tuple]]:
    """kind, start, end and whether a pattern found it, for every span of each text."""
    base = [pattern_spans(t) for t in texts]
    spans = [[(a, k, b, True) for a, k, b in own] for own in base]
    graph = _graph(texts, base)
    if graph.places:
        labels, chance = field.labels(graph)
        for i in np.flatnonzero((labels > 0) & (chance >= least) & (graph.known == 0)):
            doc, start, end = graph.places[i]
            if end > start:
                spans[doc].append((start, int(labels[i]) - 1, end, False))
    return [[(KINDS[k], a, b, p) for a, k, b, p in sorted(own)] for own in spans]


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (code points, end exclusive) of every document, in order.

    Pattern matches are always kept.  The field reads every document, as a token's
    shape can tell enough without a match nearby.  A null text counts as empty; rows repeating a doc_id, or without one, are each reported.
    """
    field = fit_field(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("pattern", pa.bool_())]))
        for batch in slices(batches, 1024):
            found = find_spans([t or "" for t in batch.column(1).to_pylist()], field)
            rows = [[dict(zip(("kind", "start", "end", "pattern"), s)) for s in own]
                    for own in found]
            yield pa.record_batch([batch.column(0), pa.array(rows, kind)],
                                  names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, spans {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows with every span replaced by its kind, such as [EMAIL], and
    n_chars, where there is such a column, counted anew.  Null texts stay null."""
    field = fit_field(docs)

    def mask(text: str, spans: list[tuple]) -> str:
        parts, last = [], 0
        for kind, start, end, _ in spans:
            if start >= last:
                parts += text[last:start], f"[{kind.upper()}]"
            last = max(last, end)
        return "".join(parts) + text[last:]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            found = find_spans([t or "" for t in texts], field)
            masked = [t and mask(t, own) for t, own in zip(texts, found)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(masked, batch.schema.field(at).type))

    masked = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in all documents, with counts and digests per document."""
    found = personal_data(read_table(spark, folder, "documents"))
    text = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.pattern and s.kind = '{k}')) as long)")
          .alias(f"n_{k}") for k in KINDS),
        F.sha2(F.array_join(F.expr(text.format("filter(spans, s -> s.pattern)")), ","), 256)
        .alias("base_sha256"),
        F.array_join(F.expr(text.format("spans")), ",").alias("spans"))
