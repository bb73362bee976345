"""Counts against plain Python, and which texts are found unlike the others. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from barlake.llm.quality_rules import judge_texts

SCHEMA = "doc_id bigint, text string, lang string, source string, distance string"
SPACE = "[^\\x20\\x09-\\x0D]+"


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(SPACE, text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if re.search(SPACE, line):
            dup_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(repeated)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n)).capitalize() + "."


def test_counts_and_odd_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "\n\n", "One\ntwo\n\nOne\n one\nOne", "a b c d e a b c d e", "x " * 300_000, "é" * 50, "A a b c d e a b c d e", "  lead  \n  lead  \n\n", " \n "]
    texts += ["".join(rng.choice("ab \n#é") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", "") for i, t in enumerate(texts)] + [(1, "", None, "s", "")]
    found = judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for r in found:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_counts(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])
        assert not (r.base_failed and r.kept)
    assert judge_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_junk_is_rejected_where_it_is_rare(spark):
    rng = random.Random(7)
    rows = [(i, "\n".join(sentence(rng, rng.randint(8, 30)) for _ in range(5)), "en", "a" if i % 3 else "b", "") for i in range(600)]
    junk = {600: "%%% ", 601: "| ", 602: ""}
    rows += [(i, mark.join(sentence(rng, 1) for _ in range(80)), "en", "a", "") for i, mark in junk.items() if mark]
    rows.append((602, sentence(rng, 80).upper(), "en", "b", ""))
    # In a source of tables, columns are no junk.
    rows += [(i, " | ".join(sentence(rng, 1) for _ in range(60)), "en", "tables", "") for i in range(700, 760)]
    kept = {r.doc_id: r.kept for r in judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(kept[i] for i in junk)
    assert all(kept[i] for i in kept if i not in junk)
