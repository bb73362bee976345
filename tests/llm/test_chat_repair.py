"""Repair of damaged conversations against trying every edit. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from barlake.llm import chat_repair
from barlake.llm.chat_repair import lightest_edits, repair_turns, summarize_repairs

SCHEMA = "conv_id bigint, turn int, role string, text string, fault string"


def every_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least (cost, letters) of all edits whose result is sound, by trying them all."""
    found = []
    choices = []
    for role, fault in turns:
        own = [(3, "D", "")]
        if fault not in ("blank", "duplicate"):
            flaw = int(fault == "truncated")
            own += [(flaw, "K", role)] + [(2 + flaw, "R", r) for r in "ua"]
        choices += [[(0, "", ""), (2, "I", "u"), (2, "I", "a"), (4, "II", "ua"), (4, "II", "au")], own]
    choices.append(choices[0] if choices else [(0, "", "")])
    for edits in itertools.product(*choices):
        if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
            found.append((sum(e[0] for e in edits), "".join(e[1] for e in edits)))
    return min(found)


def test_cheapest_edits_of_all():
    rng = random.Random(3)
    for _ in range(150):
        turns = tuple((rng.choice("suax"), rng.choice(["none", "none", "none", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 3)))
        assert list(lightest_edits(turns).values()) == [every_repair(list(turns))], turns


def test_blocks_of_a_long_conversation_agree_with_the_whole(monkeypatch):
    rng = random.Random(4)
    for _ in range(30):
        turns = [{"turn": i, "role": rng.choice(["system", "user", "assistant", "tool"]), "text": str(i), "fault": rng.choice(["none"] * 4 + ["truncated", "blank", "duplicate"])} for i in range(60)]
        whole = list(lightest_edits(tuple((t["role"][:1], t["fault"]) for t in turns)).values())[0]
        monkeypatch.setattr(chat_repair, "_BLOCK", rng.randint(1, 9))
        edits = list(chat_repair._repaired(iter(turns)))
        assert (sum(e["cost"] for e in edits), "".join(e["edit"] for e in edits)) == whole
        assert re.fullmatch("(s?(ua)+)?", "".join(e["role"][0] for e in edits if e["edit"] != "D"))
        assert [e["given_role"] for e in edits if e["edit"] != "I"] == [t["role"] for t in turns]


def test_repairs_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello there.", None), (1, 1, "assistant", "Hi!", None),
        (2, 0, "user", "Cut off", None), (2, 3, "user", "Is it?", None), (2, 3, "user", "Is it?", None),
        (3, None, None, None, None), (3, 5, "assistant", " \t", None),
        (None, 1, "system", "Be kind.", None), (None, 2, "user", "Why?  ", None),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in summarize_repairs(repair_turns(table)).collect()}
    assert set(found) == {1, 2, 3, None}

    def line(r):
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    assert line(found[1]) == (0, 0, 0, 0, 0, 0, "KK")
    assert line(found[2]) == (2, 0, 1, 1, 2, 6, "KRD")
    assert line(found[3]) == (0, 2, 0, 0, 1, 6, "DD")
    assert line(found[None]) == (0, 0, 0, 0, 0, 2, "KKI")
    assert found[None].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Why?  \nassistant:").hexdigest()
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert summarize_repairs(repair_turns(table.limit(0))).count() == 0


def test_very_long_conversation_and_text(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(3000)] + [(7, 3000, "user", "word " * 300_000, None)]
    (found,) = summarize_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert (found.truncated, found.cost, found.audit) == (1, 3, "K" * 3000 + "D")
