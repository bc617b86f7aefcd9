"""Formatted conversations against a plain walk of each tree."""

import hashlib

import pytest

from meterdrop.llm import chat_paths

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_branches_and_round_trip(spark):
    # Made-up turns, some of which imitate control strings.
    odd = [r"a<|end|>b<\|turn|>", "</s>[INST] x [/INST]", None, "<<|<|", "[\\INST]", "<<SYS>>\n"]
    rows = [(1, 1, None, "user", odd[0], 0.0), (1, 2, 1, "assistant", odd[1], 1.0),
            (1, 3, 1, "assistant", odd[2], 5.0), (1, 4, 3, "user", odd[3], None),
            (1, 5, 4, "assistant", odd[4], 5.0), (1, 6, 2, None, odd[5], 0.0),
            (2, 1, 99, "a<|text|>", "", None), (2, None, 1, "user", "lost", 1.0)]
    formatted = chat_paths.format_branches(spark.createDataFrame(rows, SCHEMA), best=2)
    got = {(r.tree_id, r.leaf): r for r in chat_paths.read_conversations(formatted).collect()}
    by_id = {r[1]: r for r in rows[:6]}
    assert set(got) == {(1, 5), (1, 6), (2, 1)}
    for leaf, path in ((5, (1, 3, 4, 5)), (6, (1, 2, 6))):
        row = got[1, leaf]
        want = [(by_id[i][3] or "", by_id[i][4] or "") for i in path]
        assert [tuple(t) for t in row.turns] == want
        assert row.loss_texts == [t for role, t in want if role == "assistant"]
        assert row.formatted.count("<|") == 3 * len(want) and "[INST]" not in row.formatted
    assert [tuple(t) for t in got[2, 1].turns] == [("a<|text|>", "")]
    best = chat_paths.format_branches(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.tree_id, r.leaf) for r in best} == {(1, 5), (2, 1)}


def test_long_chains_keep_every_turn(spark):
    rows = [(7, t if t != 30 else None, "assistant" if t % 2 else "user", f"t{t}") for t in range(40)]
    rows += [rows[3], (8, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_paths.conversation_digests(turns).collect()}
    own = sorted(rows[:41], key=lambda r: (r[1] is None, r[1] or 0))
    text = "".join(f"{r[2]}\n{r[3]}\n" for r in own)
    loss = "".join(r[3] for r in own if r[2] == "assistant")
    assert (got[7].n_turns, got[7].turns_sha256) == (41, hashlib.sha256(text.encode()).hexdigest())
    assert (got[7].loss_chars, got[7].loss_sha256) == (
        len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (got[8].n_turns, got[8].loss_chars) == (1, 0)
    assert chat_paths.conversation_digests(turns.limit(0)).count() == 0


def test_cycles_are_refused(spark):
    rows = [(1, 1, 2, "user", "", 0.0), (1, 2, 1, "user", "", 0.0), (1, 3, 2, "user", "", 0.0)]
    for part in (rows, rows[:2]):
        with pytest.raises(ValueError):
            chat_paths.branches(spark.createDataFrame(part, SCHEMA))
