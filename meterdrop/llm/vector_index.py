"""Near-duplicate embeddings through an inverted file with product quantisation.

Unit vectors go to the list of their nearest centroid, and their residual is kept as
one small code per subspace.  A vector probes its nearest lists.  Table lookups then
give its distance to each quantised member; known quantisation errors make that a
lower bound, so only certain misses are skipped, and exact cosines decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import connected_components, stage
from meterdrop.sources.tables import read_table

SAMPLE = 20_000   # vectors that centroids and codebooks are fitted on
LIST_ROWS = 200   # wanted rows of a list
MAX_CELLS = 4096  # parts that lists are cut into for more vectors than the sample has lists for
CODES = 64
CHUNK = 1024      # rows of a list compared at a time
PROBES = 16


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return (points ** 2).sum(-1)[..., None] + (centres ** 2).sum(1) - 2 * points @ centres.T


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    parts = [_squares(points[i:i + 1024], centres).argmin(1) for i in range(0, len(points), 1024)]
    return np.concatenate(parts)


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k centres, fewer when there are fewer distinct points."""
    centres = np.unique(points[np.linspace(0, len(points) - 1, k).astype(int)], axis=0)
    for _ in range(rounds):
        near = _nearest(points, centres)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class Quantizer:
    """Lists and, for each group of dimensions, the codebook of residuals.

    A list is a cell of a centre.  There is one cell per centre until the sample has
    too few vectors for more centres; then all centres share cells fitted on residuals,
    so lists keep their size however many vectors there are.  A dense group, whose
    members mostly link with each other, stays whole: its centres are merged, and it
    has one cell.
    """

    def __init__(self, sample: np.ndarray, count: int, reach: float, parts: int = 8):
        centres = _k_means(sample, max(1, min(count // LIST_ROWS, len(sample) // 4)))
        near = _nearest(sample, centres)
        spread = np.bincount(near, ((sample - centres[near]) ** 2).sum(1), len(centres))
        dense = spread / np.maximum(np.bincount(near, minlength=len(centres)), 1) <= reach ** 2 / 2
        kept: list[int] = []
        for i, to_kept in enumerate(_squares(centres, centres)):
            if not (dense[i] and (dense[kept] & (to_kept[kept] <= reach ** 2)).any()):
                kept.append(i)
        self.centres, self.dense = centres[kept], dense[kept]
        left = sample - self.centres[_nearest(sample, self.centres)]
        cells = min(MAX_CELLS, len(sample) // 4, count // (LIST_ROWS * len(kept)))
        self.cells = np.zeros((1, sample.shape[1]))
        if cells > 1:
            self.cells = np.concatenate([self.cells, _k_means(left[~self.dense[
                _nearest(sample, self.centres)]], cells)])
        left = sample - self.place(self.lists(sample, 1, reach)[:, 0])
        self.spans = np.array_split(np.arange(sample.shape[1]), min(parts, sample.shape[1]))
        self.books = [_k_means(left[:, s], CODES, 5) for s in self.spans]

    def place(self, lists: np.ndarray) -> np.ndarray:
        """The point that each list's residuals start from."""
        return self.centres[lists // len(self.cells)] + self.cells[lists % len(self.cells)]

    def lists(self, unit: np.ndarray, probes: int, reach: float) -> np.ndarray:
        """The nearest lists of each vector, its own first; -1 for one that cannot hold a
        neighbour, since a vector within `reach` lies at most that far beyond the plane
        between two lists."""
        step = max(1, (1 << 21) // (probes * len(self.cells)))
        return np.concatenate([self._lists(unit[i:i + step], probes, reach)
                               for i in range(0, len(unit), step)])

    def _lists(self, unit: np.ndarray, probes: int, reach: float) -> np.ndarray:
        width = min(max(probes, 4), len(self.centres))
        square = _squares(unit, self.centres)
        near = np.argpartition(square, width - 1, axis=1)[:, :width]
        found, far = near * len(self.cells), np.take_along_axis(square, near, 1)
        if len(self.cells) > 1:
            inner = _squares(unit[:, None] - self.centres[near], self.cells)
            inner[..., 1:][self.dense[near]] = np.inf
            found = (found[..., None] + np.arange(len(self.cells))).reshape(len(unit), -1)
            far = inner.reshape(len(unit), -1)
        order = np.lexsort((found, far), axis=1)[:, :probes]
        found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
        places = self.place(found)
        between = np.sqrt(((places - places[:, :1]) ** 2).sum(2))
        return np.where(far - far[:, :1] <= 2 * reach * between + 1e-6, found, -1)

    def encode(self, unit: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and quantisation error of each vector in its own list."""
        left = unit - self.place(lists)
        codes = np.stack([_nearest(left[:, s], b) for s, b in zip(self.spans, self.books)], 1)
        found = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], 1)
        return codes.astype(np.uint8), np.sqrt(((left - found) ** 2).sum(1))

    def distances(self, unit: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances of vectors to quantised members of one list."""
        left = unit - self.place(np.array([number]))
        total = np.zeros((len(unit), len(codes)))
        for i, (span, book) in enumerate(zip(self.spans, self.books)):
            total += _squares(left[:, span], book)[:, codes[:, i]]
        return total


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled ** 2).sum(1, keepdims=True))


def _compare(quantizer: Quantizer, least_cosine: float, reach: float):
    """Links between the rows of one group: those that ask and those that are listed."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        asks, listed = group[group["asks"]], group[group["listed"]]
        node, other = asks["node"].to_numpy(), listed["node"].to_numpy()
        if not len(node) or not len(other):
            return pd.DataFrame({"node": [], "links": [], "root": []})
        one = _unit(np.stack(asks["vector"]).astype(float))
        two = _unit(np.stack(listed["vector"]).astype(float))
        codes = np.frombuffer(b"".join(listed["codes"]), np.uint8).reshape(len(two), -1)
        bound = reach + listed["error"].to_numpy() + 1e-6
        number = int(group["list"].iloc[0])
        near = quantizer.distances(one, number, codes) <= bound ** 2
        if group["alone"].iloc[0]:  # one chunk against itself: each pair once
            near &= node[:, None] < other[None]
        a, b = np.nonzero(near)
        if group["guests"].iloc[0]:
            # Where both vectors probe each other's list, the smaller list counts the pair.
            home = asks["home"].to_numpy()[a]
            probed = np.frombuffer(b"".join(listed["probes"]), np.int64).reshape(len(two), -1)
            once = (home > number) | ~(probed[b] == home[:, None]).any(1)
            a, b = a[once], b[once]
        if len(a):
            cosine = np.concatenate([np.einsum("ij,ij->i", one[a[i:i + 65536]], two[b[i:i + 65536]])
                                     for i in range(0, len(a), 65536)])
            a, b = a[cosine >= least_cosine], b[cosine >= least_cosine]
        nodes, at = np.unique(np.concatenate([node[a], other[b]]), return_inverse=True)
        start, end = at[:len(a)], at[len(a):]
        rows = np.concatenate([listed["rows"].to_numpy()[b], asks["rows"].to_numpy()[a]])
        links = np.bincount(at, weights=rows, minlength=len(nodes)).astype(np.int64)
        root, before = np.arange(len(nodes)), None
        while before is None or (before != root).any():
            before = root.copy()
            np.minimum.at(root, start, root[end])
            np.minimum.at(root, end, root[start])
            root = root[root]
        return pd.DataFrame({"node": nodes, "links": links, "root": nodes[root]})

    return run


def fit_quantizer(vectors: DataFrame, count: int, reach: float) -> Quantizer | None:
    """Fitted on at most SAMPLE vectors, taken in hash order; None without vectors."""
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toPandas()
    if sample.empty:
        return None
    return Quantizer(_unit(np.stack(sample["vector"]).astype(float)), count, reach)


def near_vectors(embeddings: DataFrame, least_cosine: float = 0.9, probes: int = PROBES
                 ) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding).

    n_links counts the other rows at a cosine of at least `least_cosine`, in
    double precision; component_id is the smallest vec_id reachable over links,
    the row's own included; kept marks the rows that carry it.  A vector that is
    null, empty, zero or holds null or non-finite components links with nothing.
    Rows repeating a vec_id count as rows of their own.  Vectors are compared
    with those of the same length only.  Every link found is exact; with more than
    `probes` lists some may be missed, and with as many as there are lists none is.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    usable = F.expr("size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x)"
                    " or abs(x) = double('Infinity')) and exists(embedding, x -> x != 0)")
    valid = rows.where(F.coalesce(usable, F.lit(False)))
    classes = stage(valid.where("vec_id is not null").groupBy(F.col("embedding").alias("vector"))
                    .agg(F.min("vec_id").alias("node"), F.count("*").alias("rows")), "vectors")
    found = None
    for (length,) in classes.select(F.size("vector")).distinct().collect():
        part = _near_classes(classes.where(F.size("vector") == length), least_cosine, probes)
        found = part if found is None else found.union(part)
    if found is None:
        found = classes.select("node", F.col("rows").alias("links"), F.col("node").alias("root"))
    found = stage(found, "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return rows.join(known, (F.col("embedding") == F.col("vector"))
                     & F.col("vec_id").isNotNull(), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def _near_classes(classes: DataFrame, least_cosine: float, probes: int) -> DataFrame:
    reach = np.sqrt(max(0.0, 2 - 2 * least_cosine))
    quantizer = fit_quantizer(classes, classes.count(), reach)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                unit = _unit(np.stack(part.column(0).to_numpy(zero_copy_only=False)).astype(float))
                lists = quantizer.lists(unit, probes, reach)
                codes, errors = quantizer.encode(unit, lists[:, 0])
                row, place = np.nonzero(lists >= 0)
                own = pa.array(place == 0)

                def of_own(values: np.ndarray) -> pa.Array:
                    """Needed where a vector is listed, and null where it only asks."""
                    found = pa.array([v.tobytes() for v in values], pa.binary()).take(pa.array(row))
                    return pc.if_else(own, found, None)

                yield pa.record_batch(
                    [*(part.column(i).take(pa.array(row)) for i in range(3)),
                     pa.array(lists[row, place]), pa.array(lists[row, 0]), own,
                     of_own(lists), of_own(codes), pa.array(errors[row])],
                    names=["vector", "node", "rows", "list", "home", "own", "probes", "codes", "error"])

    kind = classes.schema["vector"].dataType.simpleString()
    columns = (f"vector {kind}, node long, rows long, list long, home long, own boolean,"
               " probes binary, codes binary, error double")
    dealt = stage(classes.select("vector", "node", "rows").mapInArrow(deal, columns), "lists")
    chunks = dealt.groupBy("list").agg(
        F.expr(f"ceil(count_if(own) / {CHUNK})").alias("own_chunks"),
        F.expr(f"ceil(count_if(not own) / {CHUNK})").alias("guest_chunks"))
    placed = dealt.join(chunks, "list").withColumn("chunk", F.expr(
        "pmod(xxhash64(node), if(own, own_chunks, guest_chunks))"))
    # Members meet members and guests; each task holds one chunk of either side.
    meetings = F.expr("""
        if(own,
           concat(transform(sequence(0L, own_chunks - 1), c -> named_struct(
                      'guests', false, 'one', least(c, chunk), 'two', greatest(c, chunk),
                      'asks', chunk <= c, 'listed', chunk >= c)),
                  transform(filter(sequence(0L, guest_chunks), c -> c < guest_chunks), c ->
                      named_struct('guests', true, 'one', c, 'two', chunk,
                                   'asks', false, 'listed', true))),
           transform(filter(sequence(0L, own_chunks), c -> c < own_chunks), c -> named_struct(
               'guests', true, 'one', chunk, 'two', c, 'asks', true, 'listed', false)))""")
    pairs = placed.withColumn("at", F.explode(meetings)).select(
        "list", "at.*", "vector", "node", "rows", "home", "probes", "codes", "error").withColumn(
        "alone", F.expr("not guests and one = two"))
    return pairs.groupBy("list", "guests", "one", "two").applyInPandas(
        _compare(quantizer, least_cosine, reach), "node long, links long, root long")


def embedding_near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"))
