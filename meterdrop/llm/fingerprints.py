"""SimHash fingerprints of documents and a search within a Hamming radius.

Every word's 128-bit hash votes on each bit with the word's weight, and the sign
of the sum is the bit.  Longer words are rarer and weigh more.  All of it is
DataFrame code: words become rows, and each bit is a sum, two of them kept in
the halves of one long.

Joins merge sorted sides.  Both have a row per document or more, and a broadcast
would build a table of them in the driver's memory.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import number_rows, stage
from meterdrop.sources.tables import read_table

HALF = (1 << 32) + 1
LOW = (1 << 32) - 1


def word_weight(word: Column) -> Column:
    """0 up to two characters, then one more for each, up to 30."""
    return F.greatest(F.lit(0), F.least(F.char_length(word) - 2, F.lit(30))).cast("long")


def simhash(texts: DataFrame, *keys: str) -> DataFrame:
    """keys, high, low: the 128-bit fingerprint of each row's `text`.

    keys identify the rows.  A bit is set when more than half the weight votes
    for it, so a text without words of weight gives 0, as does a null one.
    """
    words = texts.select(*keys, F.explode(F.split(
        F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", " " * 5), " ")).alias("word"))
    hashed = words.select(*keys, word_weight(F.col("word")).alias("weight"),
                          F.xxhash64("word").alias("high"), F.xxhash64("word", F.lit(1)).alias("low"))
    votes = [F.sum(F.col("weight") * F.shiftrightunsigned(part, bit).bitwiseAND(F.lit(HALF)))
             .alias(f"{part}{bit}") for part in ("high", "low") for bit in range(32)]
    sums = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)

    def bits(part: str) -> Column:
        found = F.lit(0).cast("long")
        for bit in range(32):
            both = F.col(f"{part}{bit}")
            for votes_for, place in ((both.bitwiseAND(F.lit(LOW)), bit),
                                     (F.shiftrightunsigned(both, 32), bit + 32)):
                value = F.shiftleft(F.lit(1).cast("long"), place)
                found = found.bitwiseOR(F.when(votes_for * 2 > F.col("total"), value)
                                        .otherwise(F.lit(0).cast("long")))
        return found

    return sums.select(*keys, bits("high").alias("high"), bits("low").alias("low"))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """The share of equal bits."""
    return 1 - (F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))) / 128


def hex_text(high: Column, low: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in (high, low))))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 6) -> DataFrame:
    """query_id, doc_id and distance of all prints within `radius` (0 to 7) bits of a query.

    Both sides hold doc_id, high and low.  The bits form eight blocks, of which
    `radius` differing bits leave at least 8 - radius equal.  Every choice of that
    many blocks is one table keyed by their bits; a pair is taken from the first
    table that holds it.
    """
    parts = [0xFFFF << s for s in (48, 32, 16, 0)]
    masks = []
    for kept in combinations(range(8), 8 - radius):
        pair = [sum(parts[k % 4] for k in kept if k // 4 == half) for half in (0, 1)]
        masks.append([m - (1 << 64) if m >> 63 else m for m in pair])
    tables = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in masks))

    def dealt(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.struct("doc_id", "high", "low").alias(name),
                           F.posexplode(tables).alias("table", "mask")).select(
            name, "table", F.col(f"{name}.high").bitwiseAND(F.col("mask.a")).alias("a"),
            F.col(f"{name}.low").bitwiseAND(F.col("mask.b")).alias("b"))

    high = F.col("one.high").bitwiseXOR(F.col("two.high"))
    low = F.col("one.low").bitwiseXOR(F.col("two.low"))
    distance = F.bit_count(high) + F.bit_count(low)
    agree = F.array_position(F.transform(tables, lambda m: (
        high.bitwiseAND(m["a"]) == 0) & (low.bitwiseAND(m["b"]) == 0)), F.lit(True)) - 1
    return dealt(queries, "one").hint("merge").join(dealt(prints, "two"), ["table", "a", "b"]).where(
        (distance <= radius) & (agree == F.col("table"))).select(
        F.col("one.doc_id").alias("query_id"), F.col("two.doc_id").alias("doc_id"),
        distance.alias("distance"))


def near_documents(prints: DataFrame, every: int = 100, radius: int = 6) -> DataFrame:
    """high, low and near_documents: how many rows lie within `radius` bits of a fingerprint.

    Asked for the fingerprints of documents whose doc_id is divisible by `every`.
    Equal fingerprints are searched once and counted with their number of rows, the
    asking one included.
    """
    distinct = stage(prints.groupBy("high", "low").agg(
        F.count("*").alias("copies"),
        F.min(F.when(F.col("doc_id") % every == 0, F.col("doc_id"))).alias("asking")), "distinct-prints")
    asking = distinct.where("asking is not null").select(F.col("asking").alias("doc_id"), "high", "low")
    # The search hands doc_id through, so the number of copies can stand in its place.
    found = within_radius(asking, distinct.select(F.col("copies").alias("doc_id"), "high", "low"), radius)
    counts = found.groupBy(F.col("query_id").alias("doc_id")).agg(F.sum("doc_id").alias("near_documents"))
    return asking.join(counts.hint("merge"), "doc_id").select("high", "low", "near_documents")


def next_documents(docs: DataFrame) -> DataFrame:
    """doc_id and next_id: the next smaller doc_id; after the smallest comes the largest.

    Also n_chars, the length of the document.  Rows repeating a doc_id count once,
    the longest; rows without one are left out.
    """
    lengths = docs.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.char_length("text"), F.lit(0))).alias("n_chars"))
    placed = stage(number_rows(lengths, F.desc("doc_id")), "order")
    count = placed.count()
    following = placed.select(F.col("doc_id").alias("next_id"), F.expr(
        f"(position + {count} - 1) % {max(1, count)}").alias("position"))
    return placed.join(following.hint("merge"), "position").select("doc_id", "next_id", "n_chars")


def edited_texts(docs: DataFrame, order: DataFrame) -> DataFrame:
    """key (a struct of doc_id), row, text and edited: the text whose last third is
    replaced by as many first characters (or all) of the next document.  A null text
    counts as empty, and a row without doc_id has no next document."""
    # A struct is never null, so neither join filters its texts, and one shuffle serves both.
    key = F.struct("doc_id").alias("key")
    texts = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    wanted = order.select(F.struct(F.col("next_id").alias("doc_id")).alias("key"),
                          F.col("doc_id").alias("reader_id"),
                          F.floor(F.col("n_chars") / 3).cast("int").alias("wanted"))
    heads = texts.join(wanted.hint("merge"), "key").select(
        F.col("reader_id").alias("doc_id"), F.substring("text", F.lit(1), F.col("wanted")).alias("head"))
    heads = heads.groupBy(key).agg(F.max("head").alias("head"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    return texts.join(heads.hint("merge"), "key", "left").select(
        "key", F.monotonically_increasing_id().alias("row"), "text",
        F.concat(F.substring("text", F.lit(1), F.char_length("text") - third),
                 F.substring(F.coalesce("head", F.lit("")), F.lit(1), third)).alias("edited"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    Gives doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (32 hex
    digits), near_edited and near_next: the share of bits equal to the edited text's
    and to the next document's fingerprint.  Equal texts have equal fingerprints.
    near_documents, for a doc_id divisible by 100, is the number of other rows within
    six bits of its fingerprint, and null for others.
    Rows repeating a doc_id are each reported; near_next is null without doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    order = stage(next_documents(docs), "next")
    both = edited_texts(docs, order).select(
        "key", "row", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), F.explode(F.array(
            F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
            F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("version"))
    keys = ("key", "row", "n_chars", "edited_sha256", "is_edited")
    prints = simhash(both.select(*keys[:4], "version.*"), *keys)
    pairs = prints.groupBy(*keys[:4]).agg(*(
        F.max(F.when(F.col("is_edited") == edited, F.col(part))).alias(f"{name}{part}")
        for edited, name in ((False, ""), (True, "edited_")) for part in ("high", "low")))
    pairs = stage(pairs.select("key.*", *pairs.columns[1:]), "fingerprints")
    following = pairs.groupBy(F.col("doc_id").alias("next_id")).agg(
        F.max(F.struct("n_chars", "high", "low")).alias("next"))
    near = pairs.join(order.select("doc_id", "next_id").hint("merge"), "doc_id", "left").join(
        following.hint("merge"), "next_id", "left").join(
        near_documents(pairs).hint("merge"), ["high", "low"], "left")
    own = F.col("high"), F.col("low")
    edited = F.col("edited_high"), F.col("edited_low")
    return near.select(
        "doc_id", "n_chars", "edited_sha256", hex_text(*own).alias("fingerprint"),
        hex_text(*edited).alias("edited_fingerprint"), likeness(*own, *edited).alias("near_edited"),
        likeness(*own, F.col("next.high"), F.col("next.low")).alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("near_documents") - 1).alias("near_documents"))


def document_edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, next to their edited texts and next documents."""
    return edit_likeness(read_table(spark, folder, "documents"))
