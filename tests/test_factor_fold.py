"""The closed-form factor fold against a literal step-by-step fold."""

from __future__ import annotations

import random
from collections import Counter

from meterdrop.operators import factors as fac
from meterdrop.plans.drop import Drop

SNAPSHOT_DDL = ("path string, source_row int, retailer string, period string, version string, "
                "serial string, list_pos bigint, is_first boolean, code string, factor double, "
                "voltage_level string, importer string, exporter string")


def stepwise(rows):
    """Fold one scope's snapshot rows file by file, exactly as the rule reads.

    Returns (state after each file keyed by (serial, list_pos), changes).
    """
    files = {}
    for r in rows:
        files.setdefault((r["list_pos"], r["serial"], r["is_first"]), []).append(r)
    state: list[tuple] = []
    after = {}
    changes = []
    for (list_pos, serial, is_first), lines in sorted(files.items()):
        lines.sort(key=lambda r: r["source_row"])
        as_row = [(r["code"], r["factor"], r["voltage_level"], r["importer"], r["exporter"])
                  for r in lines]
        if is_first:
            state = list(as_row)
        else:
            cut = {}
            for row in as_row:
                cut[row[0]] = row
            before = list(state)
            for code, row in cut.items():
                if row in before:
                    continue
                if any(s[0] == code for s in state):
                    state = [row if s[0] == code else s for s in state]
                    changes.append((serial, list_pos, *row, "update"))
                else:
                    state.append(row)
                    changes.append((serial, list_pos, *row, "insert"))
        after[(serial, list_pos)] = Counter(state)
    return after, changes


def check(snapshots_df):
    rows = [r.asDict() for r in snapshots_df.collect()]
    scopes = {}
    for r in rows:
        scopes.setdefault((r["retailer"], r["period"], r["version"]), []).append(r)
    expected_state, expected_steps, expected_changes = Counter(), Counter(), Counter()
    for scope, scope_rows in scopes.items():
        after, changes = stepwise(scope_rows)
        last = max(after, key=lambda k: k[1])
        for row, n in after[last].items():
            expected_state[(*scope, *row, n)] += 1
        for (serial, list_pos), state in after.items():
            for row, n in state.items():
                expected_steps[(*scope, serial, list_pos, *row, n)] += 1
        for c in changes:
            expected_changes[(*scope, *c)] += 1
    got_state = Counter(tuple(r) for r in fac.factor_state(snapshots_df).collect())
    got_steps = Counter(tuple(r) for r in fac.factor_state_by_snapshot(snapshots_df).collect())
    got_changes = Counter(tuple(r) for r in fac.factor_changes(snapshots_df).collect())
    assert got_state == expected_state
    assert got_steps == expected_steps
    assert got_changes == expected_changes


def test_fold_on_tables(spark, drop_dir):
    check(Drop(spark, drop_dir).snapshots)


def test_fold_on_random_histories(spark):
    rnd = random.Random(7)
    rows = []
    for s in range(80):
        files = rnd.randint(1, 5)
        first_empty = rnd.random() < 0.15
        for f in range(files):
            is_first = f == 0
            if is_first and first_empty:
                continue
            for line in range(rnd.randint(0, 5)):
                rows.append((f"/p/{s}/t{f}", line + 2, "R", f"2024-{s:02d}", "TxF", f"{f:04d}",
                             10 + f, is_first, rnd.choice(["A", "a", "B", "A "]),
                             rnd.choice([1.0, 2.0, None]), rnd.choice(["1", None]), "X", "Y"))
    check(spark.createDataFrame(rows, SNAPSHOT_DDL))
