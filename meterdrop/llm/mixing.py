"""Mixing sources to target weights by entropy balancing.

Each document gets a rate between 0 and `most` copies.  Two constraints hold for each
source: its words meet their target, and the mean size of its documents grows by a wanted
factor, as a mix of longer documents has fewer breaks.  Among all rates that meet them, the ones closest to equal rates (in
entropy) tilt exponentially with the document's size x: rate = most / (1 + exp(-(a + b x))).
The convex dual is solved for each source by Newton steps whose sums Spark aggregates.
The mean size gives way where a source cannot reach both, as one taken almost whole; the
target does not.  Rates then become whole copies, with the rounding error of one document
handed on to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import WORD, stage
from meterdrop.sources.tables import read_table

GROUP = 2000
STEPS = 60
# How strongly `a` is held at its value for equal rates, so that a mean size out of reach
# still leaves one solution.
HOLD = 0.01


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float
                   ) -> DataFrame:
    """source, n, source_size, target for (source, size) rows.

    Sources by code point, null last, take the weights in turn and share `share`
    times all sizes.  A target stops at `most` times its source's size; the
    excess is shared by weight among the others until none is above.
    """
    sums = stage(sizes.groupBy("source").agg(
        F.count("*").alias("n"), F.sum("size").alias("source_size")), "sources")
    turn = F.expr(f"row_number() over (order by source asc nulls last) % {len(weights)}")
    values = F.array(*(F.lit(float(w)) for w in (weights[-1], *weights[:-1])))
    sums = stage(sums.withColumn("turn", turn).withColumn(
        "weight", values[F.col("turn")]).drop("turn"), "sources")
    wanted = share * (sums.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        capped = F.expr(f"{most} * source_size <= {level!r}D * weight")
        held, free = sums.agg(F.sum(F.when(capped, most * F.col("source_size")).otherwise(0.0)),
                              F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        higher = (wanted - held) / free if free else level
        if higher <= level * (1 + 1e-12):
            return sums.withColumn("target", F.least(
                most * F.col("source_size"), F.lit(level) * F.col("weight"))).drop("weight")
        level = higher


def balanced_rates(sizes: DataFrame, targets: DataFrame, most: float, mean_size: float
                   ) -> DataFrame:
    """source, base, tilt and mean: the dual solution a and b of each source, where size
    counts in units of the source's mean size.

    The taken documents have `mean_size` times that mean.  Sums run over one row per
    source and distinct size.  Steps are at most 2 long, which keeps early ones in bounds.
    """
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    counts = stage(counts, "size-counts")
    filled = counts.groupBy(F.col("source").alias("of")).agg(F.sum("n").alias("filled"))
    state = targets.drop("n").where(f"source_size > 0 and target < {most} * source_size").join(
        filled, F.col("source").eqNullSafe(F.col("of"))).selectExpr(
        "source", "target", "source_size / filled as mean", f"{HOLD} * filled as hold",
        f"ln(target / ({most} * source_size - target)) as start", "0D as tilt")
    state = stage(state.where("target > 0").withColumn("base", F.col("start")), "tilts")
    for _ in range(STEPS):
        rate = F.expr(f"{most} / (1 + exp(-(base + tilt * size / mean)))")
        bend = F.col("n") * F.col("rate") * (1 - F.col("rate") / most)
        x = F.col("size") / F.col("mean")
        sums = counts.join(state.withColumnRenamed("source", "of"),
                           F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate).groupBy(
            "of").agg(F.sum(F.col("n") * F.col("rate")).alias("docs"),
                      F.sum(F.col("n") * F.col("rate") * x).alias("words"),
                      F.sum(bend).alias("h0"), F.sum(bend * x).alias("h1"), F.sum(bend * x * x).alias("h2"))
        # Both constraints in units of mean documents.
        off = state.join(sums, F.col("source").eqNullSafe(F.col("of"))).selectExpr(
            "source", "target", "mean", "hold", "start", "base", "tilt", "h0 + hold as h0", "h1", "h2",
            "(h0 + hold) * h2 - h1 * h1 as det",
            f"target / mean / {mean_size} - docs - hold * (base - start) as more_docs",
            "target / mean - words as more_words")
        steps = off.selectExpr(
            "source", "target", "mean", "hold", "start", "base", "tilt",
            "greatest(abs(more_docs), abs(more_words)) * mean / target as off",
            "if(det > 1e-9 * h0 * h2, (h2 * more_docs - h1 * more_words) / det, more_words / h1) as up",
            "if(det > 1e-9 * h0 * h2, (h0 * more_words - h1 * more_docs) / det, 0) as turn")
        state = stage(steps.withColumn("part", F.expr(
            "if(off < 1e-5, 0, least(1, 2 / greatest(abs(up), abs(turn), 1e-9)))")).selectExpr(
            "source", "target", "mean", "hold", "start", "base + part * up as base", "tilt + part * turn as tilt", "off"),
            "tilts")
        if not state.where("off >= 1e-5").head(1):
            break
        state = state.drop("off")
    return state.select("source", "base", "tilt", "mean")


def _whole_copies(most: int):
    """Copies for the documents of one group, largest first, so that the last
    ones, the smallest, settle the rounding error of the others."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True])
        owed, copies = 0.0, []
        for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
            owed += size * rate
            copies.append(min(most, max(0, round(owed / size))) if size else 0)
            owed -= size * copies[-1]
        return group.assign(copies=copies)[["doc_id", "size", "source_size", "target", "copies"]]

    return run


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  most: int = 2, mean_size: float = 1.1) -> DataFrame:
    """doc_id, size (words), source_size, target and copies of every document.

    The mix takes `copies` whole copies, at most `most`, so that each source's
    words come near its target and its documents get `mean_size` times their mean size,
    as far as their sizes allow.  A null text has size 0 and is not taken; a null
    source is a source of its own.  Rows repeating a doc_id are weighed one by
    one.  Reruns give the same copies.  No rows give no rows.
    """
    sizes = stage(docs.select(
        F.col("doc_id").cast("long"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes")
    targets = stage(source_targets(sizes, weights, share, most), "targets")
    tilts = balanced_rates(sizes, targets, most, mean_size).withColumnRenamed("source", "of")
    known = targets.join(tilts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "n", "source_size", "target", "base", "tilt", "mean")
    # Without a tilt the target stands at its limit: every document counts in full.
    rated = sizes.join(known, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", "of",
        F.expr(f"if(tilt is null, {most}, {most} / (1 + exp(-(base + tilt * size / mean))))")
        .cast("double").alias("rate"),
        F.expr(f"pmod(xxhash64(doc_id, size), ceil(n / {GROUP}))").alias("part"))
    return rated.groupBy("of", "part").applyInPandas(
        _whole_copies(most),
        "doc_id long, size long, source_size long, target double, copies long")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2, 1 in turn and share 150% of all words."""
    return mix_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken.

    Rows repeating a doc_id share the largest number of copies any of them got.
    """
    copies = mix_documents(docs).where("copies > 0").groupBy(
        F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies_taken"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return rows.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("taken_id"))).select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies_taken")))).select("doc.*")
