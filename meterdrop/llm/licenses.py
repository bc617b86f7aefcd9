"""Licences of files in a source tree.

Passages that speak of a licence are compared with known wordings by the cosine
of their TF-IDF vectors.  A file without a licence of its own inherits that of
the licence file in its nearest ancestor folder.  Equal passages are weighed
once, and folders are resolved once, however many files share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdrop.llm.common import stage
from meterdrop.llm.license_templates import TEMPLATES, full_texts

LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
SPEAKS = r"(?i)licen[cs]e|copyright|permission is (?:hereby )?granted|redistribution and use|public domain|free software"
# Runs of commented lines, delimited comments, and paragraphs, which lines without a letter
# or digit divide.  Possessive loops keep long runs off the stack.
_COMMENTED = r"[ \t]*+(?:#|//|/\*|\*|--|;|%)[^\n]*+"
_WORDED = r"[^\p{L}\p{N}\n]*+[\p{L}\p{N}][^\n]*+"
BLOCKS = (rf"(?m)^{_COMMENTED}(?:\n{_COMMENTED})*+", r"(?s)/\*.*?\*/|<!--.*?-->",
          rf"(?m)^{_WORDED}(?:\n{_WORDED})*+")
# From here on a passage counts as the text of a licence itself.
VERBATIM = 0.9
TERM = r"[a-z0-9][a-z0-9.+-]*[a-z0-9]|[a-z0-9]"


def _terms(passages: DataFrame) -> DataFrame:
    """key, term, times"""
    terms = F.regexp_extract_all(F.lower("passage"), F.lit(TERM), F.lit(0))
    return passages.select("key", F.explode(terms).alias("term")).groupBy(
        "key", "term").agg(F.count("*").alias("times"))


def match_passages(passages: DataFrame, least: float = 0.6) -> DataFrame:
    """key, license, cosine, verbatim: the likeliest licence of each distinct passage,
    and whether the passage is that licence's full text.

    passages holds passage, key (its digest, which stands for it in joins, as texts
    are long) and files, the number of files with it.  A term's
    rarity is counted over all of them.  Passages under `least` are left out;
    ties go to the first licence by name.
    """
    spark = passages.sparkSession
    templates = spark.createDataFrame(
        [(*t, False) for t in TEMPLATES] + [(*t, True) for t in full_texts()],
        "license string, passage string, whole boolean").withColumn("key", F.md5("passage"))
    counted = passages.unionByName(templates.select("passage", "key", F.lit(1).cast("long").alias("files")))
    terms = stage(_terms(counted.dropDuplicates(["key"])), "license-terms")
    counted = stage(counted.groupBy("key").agg(F.sum("files").alias("files")), "license-passages")
    all_files = counted.agg(F.sum("files")).first()[0]
    rarity = terms.join(counted, "key").groupBy("term").agg(F.sum("files").alias("holding")).select(
        "term", (F.log(F.lit(1.0 + all_files) / (1 + F.col("holding"))) + 1).alias("rarity"))
    weighted = terms.join(rarity, "term").select(
        "key", "term", ((1 + F.log("times")) * F.col("rarity")).alias("weight"))
    norms = weighted.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    weighted = weighted.join(norms, "key").select(
        "key", "term", (F.col("weight") / F.col("norm")).alias("weight"))
    # The wordings are a fixed list of some ten thousand terms.
    known = templates.drop("passage").join(weighted, "key").select(
        "license", "whole", F.col("key").alias("wording"), "term", F.col("weight").alias("known_weight"))
    cosines = weighted.join(F.broadcast(known), "term").groupBy(
        "key", "license", "whole", "wording").agg(
        F.sum(F.col("weight") * F.col("known_weight")).alias("cosine")).where(
        F.col("cosine") >= least)
    return cosines.groupBy("key").agg(
        F.min(F.struct((-F.round("cosine", 9)).alias("far"), "license", "whole")).alias("best")).select(
        "key", "best.license", (-F.col("best.far")).alias("cosine"),
        (F.col("best.whole") & (F.col("best.far") <= -VERBATIM)).alias("verbatim"))


def find_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """path, license, origin, cosine and license_folder for every row of (path, text).

    origin is `header` for a passage of the file itself, `folder` for an inherited
    licence, whose folder is then given, and null without either.  A licence file
    is read whole, other files by lines, comments and paragraphs.  Of several
    passages the closest counts, after those that are a licence's full text.  A
    null text counts as empty; a null path inherits nothing; rows repeating a path
    are each reported with their own licence, and equal licence files of one folder
    count once.
    """
    # Path and text tell rows apart; a struct is never null, so all rows can be joined on it.
    files = files.select("path", "text", F.struct("path", F.md5("text").alias("text")).alias("file"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    is_license = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    text = F.replace("text", F.lit("\r\n"), F.lit("\n"))
    pieces = F.array_distinct(F.concat(F.split(text, "\n"), *(
        F.regexp_extract_all(text, F.lit(block), F.lit(0)) for block in BLOCKS)))
    spoken = files.where(F.col("text").rlike(SPEAKS)).select("file", F.explode(F.when(
        is_license, F.array("text")).otherwise(
            F.filter(pieces, lambda piece: piece.rlike(SPEAKS)))).alias("passage"))
    spoken = stage(spoken.withColumn("key", F.md5("passage")).dropDuplicates(["file", "key"]), "passages")
    matched = stage(match_passages(spoken.groupBy("key").agg(
        F.any_value("passage").alias("passage"), F.count("*").alias("files")), least), "license-matches")
    own = spoken.select("file", "key").join(matched, "key").groupBy("file").agg(
        F.min(F.struct((~F.col("verbatim")).alias("declared"), (-F.col("cosine")).alias("far"),
                       "license")).alias("own"))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = own.select("own", "file.path").where(is_license).select(folder.alias("license_folder"), "own").groupBy(
        "license_folder").agg(F.min("own").alias("granted"))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)),
                        lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("license_folder")).join(
        granted, "license_folder").groupBy("folder").agg(
        F.max_by(F.struct("license_folder", "granted"), F.length("license_folder")).alias("from"))

    known = files.select("path", "file", folder.alias("folder")).join(own, "file", "left").join(
        nearest, "folder", "left")
    has_own = F.col("own").isNotNull()
    return known.select(
        "path", F.coalesce("own.license", "from.granted.license").alias("license"),
        F.when(has_own, "header").when(F.col("from").isNotNull(), "folder").alias("origin"),
        (-F.coalesce("own.far", "from.granted.far")).alias("cosine"),
        F.when(~has_own, F.col("from.license_folder")).alias("license_folder"))
