"""Loss factors: snapshot rows, the month's resolved state, and divisors.

Several ``tfroc`` snapshots per folder and version list each frontier's loss
factor.  They apply in listing order: the first file seeds the state with all
of its rows (duplicate codes kept); each later file, cut to its last row per
code, overwrites every state row of a code whose row changed, or appends a new
code.  Nothing is deleted, and the final state applies to the whole month.

The fold is computed without a loop.  For one code, the first later row that
is not among the seed rows triggers a change; from then on the state is
max(n, 1) copies (n seed rows) of the most recent later row.  If no later row
differs from the seed, the seed rows stand.  So the final state needs only
per-code aggregates, and the state after each file follows from a window over
that code's few later rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterdrop import SCOPE
from meterdrop.functions.values import is_number_or_missing, parse_number
from meterdrop.operators.catalog import FACTORS_FAMILY
from meterdrop.operators.readings import distinct_lines

ATTRS = ["factor", "voltage_level", "importer", "exporter"]
ROW = ["code"] + ATTRS
SNAPSHOT_COLUMNS = (["path", "source_row", "retailer", "period", "version", "serial",
                     "list_pos", "is_first"] + ROW)
STATE_COLUMNS = SCOPE + ROW + ["copies"]


def classified_factor_rows(factor_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of cataloged snapshot files, parsed, each with a reject reason or null."""
    files = (catalog.where(F.col("family") == FACTORS_FAMILY)
             .select("path", "retailer", "period", "version", "serial", "list_pos", "is_first"))
    lines = distinct_lines(factor_rows).join(files, "path")
    text = F.col("factor_de_perdidas")
    reason = (F.when(F.col("codigo_frontera").isNull(), F.lit("null_code"))
              .when(~is_number_or_missing(text), F.lit("bad_number")))
    return lines.select(
        "path", "source_row", "retailer", "period", "version", "serial", "list_pos", "is_first",
        F.col("codigo_frontera").alias("code"), parse_number(text).alias("factor"),
        F.col("nivel_de_tension").alias("voltage_level"),
        F.col("agente_importa").alias("importer"), F.col("agente_exporta").alias("exporter"),
        reason.alias("reason"))


def accepted_snapshots(classified: DataFrame) -> DataFrame:
    """The accepted rows of classified_factor_rows: the snapshot table."""
    return classified.where(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)


def rejected_snapshots(classified: DataFrame) -> DataFrame:
    """The quarantined rows of classified_factor_rows."""
    return classified.where(F.col("reason").isNotNull()).select("path", "source_row", "reason")


def factor_snapshots(factor_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted snapshot rows: the five factor columns with file order."""
    return accepted_snapshots(classified_factor_rows(factor_rows, catalog))


def factor_rejects(factor_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quarantined snapshot rows: null_code or bad_number."""
    return rejected_snapshots(classified_factor_rows(factor_rows, catalog))


def by_code(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows hash-partitioned by (scope, code), tagged for the fold.

    Every later step of the fold is keyed by (scope, code) or a finer key, so
    this one shuffle serves them all; the windows and aggregates below reuse
    it.  A window group is one code's rows in one month: its seed rows and at
    most one row per later file after the cut.

    Added columns: ``seed_n`` (the code's rows in the first file), ``is_cut``
    (the last row of its later file for the code), ``is_new`` (a cut row
    equal to none of the code's seed rows), ``changed`` (the code has a new
    row) and ``last_cut`` (the code's cut row of the highest list_pos).
    """
    row = F.struct(*ATTRS)
    code = Window.partitionBy(*SCOPE, "code")
    in_file = Window.partitionBy(*SCOPE, "code", "list_pos").orderBy(F.desc("source_row"))
    first = F.col("is_first")
    tagged = (snapshots.repartition(*SCOPE, "code")
              .withColumns({
                  "seed_rows": F.collect_set(F.when(first, row)).over(code),
                  "seed_n": F.count_if(first).over(code),
                  "is_cut": ~first & (F.row_number().over(in_file) == 1),
              }))
    new = F.col("is_cut") & ~F.array_contains("seed_rows", row)
    tagged = tagged.withColumn("is_new", new)
    return tagged.withColumns({
        "changed": F.bool_or("is_new").over(code),
        "last_cut": F.max(F.when(F.col("is_cut"), F.struct("list_pos", row.alias("row"))))
        .over(code),
    }).drop("seed_rows")


def seed_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct rows of each scope's first file, with how many copies it holds."""
    return (snapshots.where("is_first").groupBy(*SCOPE, *ROW)
            .agg(F.count(F.lit(1)).alias("copies")))


def cut_rows(snapshots: DataFrame) -> DataFrame:
    """Each later file cut to its last row (highest source_row) per exact code,
    flagged ``is_new`` when that row equals none of the code's seed rows, with
    the code's seed row count ``seed_copies`` (null when it has none)."""
    return (by_code(snapshots).where("is_cut")
            .select(*SCOPE, "serial", "list_pos", *ROW, "is_new",
                    F.when(F.col("seed_n") > 0, F.col("seed_n")).cast("bigint")
                    .alias("seed_copies")))


def factor_state(snapshots: DataFrame) -> DataFrame:
    """The final loss-factor state per scope: distinct rows with their copies.

    A changed code holds max(n, 1) copies of its latest later row; an
    unchanged code keeps its seed rows.  One shuffle (by scope and code).
    """
    tagged = by_code(snapshots)
    last = F.col("last_cut")
    changed = (tagged.where(F.col("changed") & F.col("is_cut")
                            & (F.col("list_pos") == last.list_pos))
               .select(*SCOPE, "code", *[last.row[a].alias(a) for a in ATTRS],
                       F.greatest(F.col("seed_n"), F.lit(1)).cast("bigint").alias("copies")))
    kept = (tagged.where(~F.col("changed") & F.col("is_first"))
            .groupBy(*SCOPE, *ROW).agg(F.count(F.lit(1)).alias("copies")))
    return changed.unionByName(kept).select(*STATE_COLUMNS)


def _code_timeline(snapshots: DataFrame) -> DataFrame:
    """Later cut rows per code with the index of the code's first change, the
    index of the code's next later row, and the scope's seed copy count."""
    cuts = cut_rows(snapshots)
    files = snapshot_files(snapshots)
    code = Window.partitionBy(*SCOPE, "code")
    ordered = code.orderBy("file_idx")
    return (cuts.join(files.select(*SCOPE, "list_pos", "file_idx"), SCOPE + ["list_pos"])
            .withColumns({
                "change_idx": F.min(F.when(F.col("is_new"), F.col("file_idx"))).over(code),
                "next_idx": F.lead("file_idx").over(ordered),
                "prev_row": F.lag(F.struct(*ATTRS)).over(ordered),
            }))


def snapshot_files(snapshots: DataFrame) -> DataFrame:
    """Snapshot files per scope numbered 1.. in list_pos order, with the count."""
    files = snapshots.select(*SCOPE, "serial", "list_pos").distinct()
    scope = Window.partitionBy(*SCOPE)
    return files.withColumns({
        "file_idx": F.row_number().over(scope.orderBy("list_pos")),
        "files": F.count(F.lit(1)).over(scope),
    })


def factor_state_by_snapshot(snapshots: DataFrame) -> DataFrame:
    """The state after each snapshot file: one row per file and distinct state row.

    Each seed row and each effective later row holds for a run of consecutive
    files; the run is expanded to the files it covers.  The output is as large
    as (files x state rows) by definition, but no step pairs rows within a
    group: runs come from a window over one code's later rows.
    """
    files = snapshot_files(snapshots)
    counts = files.select(*SCOPE, "files").distinct()
    timeline = _code_timeline(snapshots)
    first_change = timeline.select(*SCOPE, "code", "change_idx").distinct()
    seed_runs = (seed_rows(snapshots).join(first_change, SCOPE + ["code"], "left")
                 .join(counts, SCOPE)
                 .select(*SCOPE, *ROW, "copies", F.lit(1).alias("start"),
                         F.coalesce(F.col("change_idx") - 1, F.col("files")).alias("stop")))
    later_runs = (timeline.where(F.col("file_idx") >= F.col("change_idx"))
                  .join(counts, SCOPE)
                  .select(*SCOPE, *ROW,
                          F.greatest(F.coalesce("seed_copies", F.lit(0)), F.lit(1))
                          .cast("bigint").alias("copies"),
                          F.col("file_idx").alias("start"),
                          F.coalesce(F.col("next_idx") - 1, F.col("files")).alias("stop")))
    runs = seed_runs.unionByName(later_runs).where(F.col("start") <= F.col("stop"))
    expanded = runs.withColumn("file_idx", F.explode(F.sequence("start", "stop")))
    return (expanded.join(files.select(*SCOPE, "file_idx", "serial", "list_pos"),
                          SCOPE + ["file_idx"])
            .select(*SCOPE, "serial", "list_pos", *ROW, "copies"))


def factor_changes(snapshots: DataFrame) -> DataFrame:
    """Later rows that change the state before their file: update or insert.

    The first change of a code is an insert when the seed lacks the code;
    afterwards a row changes the state exactly when it differs from the code's
    previous later row.
    """
    t = _code_timeline(snapshots)
    differs = ~F.col("prev_row").eqNullSafe(F.struct(*ATTRS))
    first = F.col("file_idx") == F.col("change_idx")
    changed = first | ((F.col("file_idx") > F.col("change_idx")) & differs)
    action = F.when(first & F.col("seed_copies").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return (t.where(changed)
            .select(*SCOPE, "serial", "list_pos", *ROW, action.alias("action")))


def factor_divisors(state: DataFrame) -> DataFrame:
    """Per scope and lower-cased frontier: the sum of its state rows' factors.

    Copies count, case variants of a code add up, and any null factor makes the
    divisor null.
    """
    weighted = F.col("factor") * F.col("copies")
    return (state.withColumn("frontier", F.lower("code"))
            .groupBy(*SCOPE, "frontier")
            .agg(F.when(F.count_if(F.col("factor").isNull()) > 0, F.lit(None).cast("double"))
                 .otherwise(F.sum(weighted)).alias("divisor"),
                 F.sum("copies").cast("bigint").alias("state_rows")))


def code_case_variants(state: DataFrame) -> DataFrame:
    """Frontiers whose final state holds the same code in several spellings."""
    return (state.withColumn("frontier", F.lower("code"))
            .groupBy(*SCOPE, "frontier")
            .agg(F.sort_array(F.collect_set("code")).alias("spellings"))
            .where(F.size("spellings") >= 2))


def factor_change_log(states: DataFrame) -> DataFrame:
    """Each frontier's sequence of effective factors, with the file that set each.

    ``states`` is factor_state_by_snapshot.  A row is given for the first file with
    the frontier and for each file after which its list of factors (every copy,
    ascending, nulls last) differs from the one before.  Case variants of a code
    are one frontier.
    """
    copies = F.array_repeat("factor", F.col("copies").cast("int"))
    lists = (states.groupBy(*SCOPE, F.lower("code").alias("frontier"), "serial", "list_pos")
             .agg(F.array_sort(F.flatten(F.collect_list(copies))).alias("factors"),
                  F.when(F.count_if(F.col("factor").isNull()) == 0,
                         F.sum(F.col("factor") * F.col("copies"))).alias("divisor")))
    in_order = Window.partitionBy(*SCOPE, "frontier").orderBy("list_pos")
    return (lists.withColumn("before", F.lag("factors").over(in_order))
            .where(~F.col("factors").eqNullSafe(F.col("before")))
            .select(*SCOPE, "frontier",
                    F.row_number().over(in_order).cast("bigint").alias("change_no"),
                    "serial", "list_pos", "factors", "divisor"))
