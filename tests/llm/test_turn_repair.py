"""Repaired conversations against a search over all edits."""

import random
import re
from functools import lru_cache

import pytest

from plantstream.llm import turn_repair


def plain_repair(rows):
    """Report and mended turns of one conversation given as (turn, role, text), by trying every edit."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, said, inserted=0):
        options = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", said) else []
        due = "a" if said[-1:] == "u" else "u"
        short = lambda s: ("s" if s.startswith("s") else "") + ("" if s.strip("s") == "" else "ua" if s[-1] == "a" else "u")

        def go(cost, edit, row, i, said, inserted=0):
            rest = best(i, short(said), inserted)
            options.append((cost + rest[0], edit + rest[1], (*row, *rest[2])))
        name = {"u": "user", "a": "assistant"}[due]
        if inserted < 2:
            go(2, "I", ((name, ""),), i, said + due, inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            go(3, "D", (), i + 1, said)
            if faults[i] in ("", "truncated"):
                more = faults[i] == "truncated"
                if role[:1] == due or role[:1] == "s" and not said:
                    go(more, "K", ((role, text),), i + 1, said + role[:1])
                go(2 + more, "R", ((name, text),), i + 1, said + due)
        return min(options) if options else (10 ** 9, "", ())

    cost, audit, mended = best(0, "")
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    roles = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), list(mended)


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", bits)  # small chunks, so that conversations are cut
    # Made-up chat turns with nulls, odd roles, repeated rows and repeated numbers.
    rng = random.Random(bits)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.choice([1, 2, 5, 9, 40])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), role, rng.choice(["Yes.", "No!", "cut off", " \n", "", None, f"Turn {turn}. "])))
    rows += [rows[3]] * 5
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3)
    repaired = turn_repair.repair_conversations(table)
    want = {conv: plain_repair([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert {r[0]: tuple(r[1:]) for r in repaired.report().collect()} == {c: w[0] for c, w in want.items()}
    mended = {c: [] for c in want}
    for r in sorted(repaired.turns().where("edit != 'D'").collect(), key=lambda r: r.place):
        mended[r.conv_id].append((r.role, r.text))
    assert mended == {c: w[1] for c, w in want.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired = turn_repair.repair_conversations(empty)
    assert repaired.report().count() == repaired.turns().count() == 0
