"""One quarantine table of everything the jobs refuse, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdrop import SCOPE
from meterdrop.operators.catalog import FACTORS_FAMILY, READINGS_FAMILY
from meterdrop.operators.readings import reading_files

QUARANTINE_COLUMNS = ["kind", "path", "source_row", "retailer", "period", "version", "reason"]


def _shape(df: DataFrame, kind: str, **cols) -> DataFrame:
    out = {"kind": F.lit(kind)}
    for c in QUARANTINE_COLUMNS[1:]:
        out[c] = cols.get(c, F.col(c) if c in df.columns else F.lit(None))
    typed = {"kind": "string", "path": "string", "source_row": "int", "retailer": "string",
             "period": "string", "version": "string", "reason": "string"}
    return df.select(*[out[c].cast(typed[c]).alias(c) for c in QUARANTINE_COLUMNS])


def rejected_inputs(rejected_names: DataFrame, catalog: DataFrame, reading_rejects: DataFrame,
                    factor_rejects: DataFrame, readiness: DataFrame) -> DataFrame:
    """Rejected names, undatable or empty files, rejected rows and unready scopes."""
    files = catalog.select("path", "retailer", "period", "version", "family", "size_bytes")
    bad_date = (reading_files(catalog).where(F.col("reading_date").isNull()))
    empty = files.where(F.col("family").isin(READINGS_FAMILY, FACTORS_FAMILY)
                        & (F.col("size_bytes") == 0))
    rows = reading_rejects.select("path", "source_row", "reason").unionByName(
        factor_rejects.select("path", "source_row", "reason"))
    rows = rows.join(files.select("path", "retailer", "period", "version"), "path")
    scopes = readiness.where(~F.col("ready"))
    return (_shape(rejected_names, "name")
            .unionByName(_shape(bad_date, "file", reason=F.lit("bad_date")))
            .unionByName(_shape(empty, "file", reason=F.lit("empty")))
            .unionByName(_shape(rows, "row"))
            .unionByName(_shape(scopes, "scope",
                                reason=F.when(F.col("tfroc_files") == 0, F.lit("no_factor_files"))
                                .otherwise(F.lit("no_reading_files")))))


def refused_files(account: DataFrame, catalog: DataFrame) -> DataFrame:
    """Files of (path, status) as quarantine rows, the status being the reason."""
    files = account.select("path", F.col("status").alias("reason"))
    return _shape(files.join(catalog.select("path", *SCOPE), "path"), "file")
