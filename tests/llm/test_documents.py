"""Operators on documents, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import decontaminate, hidden_markov, mixing, pii, shingle_join, tokens, toxicity
from barlake.plans.sinks import write_job_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, end string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, length: int, words: int = 400) -> list[str]:
    return [f"w{int(words * rng.random() ** 2)}" for _ in range(length)]


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rng = random.Random(5)
    out: list[str | None] = [" ".join(sentence(rng, rng.randint(1, 90))) for _ in range(60)]
    for copied in out[:12]:  # near copies: some words changed
        words = copied.split()
        for _ in range(3):
            changed = [("new" if rng.random() < 0.02 else w) for w in words]
            out.append("  ".join(changed).upper())
    out += [None, "", " \t\n", "one", "one two", "One  two", " ".join(sentence(rng, 30_000)), "é ü 漢字 " * 7]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", ("a", "b", None)[i % 3], 0, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(sets: dict[int, set]) -> dict[int, int]:
    """For each id the smallest one that it reaches by links, from a comparison of all pairs."""
    parent = {i: i for i in sets}

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {i: find(i) for i in sets}


def test_near_duplicates_equal_brute_force(documents, texts, empty):
    sets = {i: shingles(t) for i, t in texts.items()}
    groups = linked_groups(sets)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(documents).collect()}
    assert found == {i: (len(s), groups[i]) for i, s in sets.items()}
    assert len({c for _, c in found.values()}) < len(found) - 10
    assert shingle_join.near_duplicates(empty).count() == 0

    kept = shingle_join.keep_one_each(documents.unionByName(documents.limit(3)))
    assert kept.columns == documents.columns
    worded = {groups[i] for i, s in sets.items() if s}
    assert {r.doc_id for r in kept.collect()} >= worded
    assert kept.where("text is not null and trim(text) != ''").count() >= len(worded)


def test_altered_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(4)

    def altered(words: list[str], times: int) -> list[str]:
        words = list(words)
        for _ in range(times):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice(([f"x{rng.random()}"], [f"y{rng.randrange(3)}"], []))
        return words

    original = [f"w{i}" for i in range(120)]
    copies = [altered(original, rng.randint(1, 6)) for _ in range(400)]
    for parent in copies[:40]:  # copies of copies, some too far from the original to link with it
        copies += [altered(parent, rng.randint(1, 3)) for _ in range(3)]
    texts = dict(enumerate(" ".join(words) for words in copies))
    tried = []

    def counted(df, job, *order):
        table = write_job_table(df, job, *order)
        if set(table.columns) == {"a", "b"} and job != "shingle-links":
            tried.append(table.count())
        return table

    monkeypatch.setattr(shingle_join, "write_job_table", counted)
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    groups = linked_groups({i: shingles(t) for i, t in texts.items()})
    assert found == groups
    sizes = sorted(Counter(groups.values()).values())
    assert sizes[-1] > 150 and sizes[-2] > 1 and sizes.count(1) > 50
    assert sum(tried) < 10 * len(texts)


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(sentence(rng, 40)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (None, d), (9, e), (8, e), (None, None), (None, "")]
    kept = shingle_join.keep_one_each(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, a), (None, b), (7, c), (7, d), (8, e), (None, None), (None, "")])


def test_language_scores(documents, texts, empty):
    found = {r.doc_id: r for r in hidden_markov.score_texts(documents, F.col("doc_id") % 4 != 1).collect()}
    tokens_of = {i: [*WORD.findall(lower(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens_of.items() if i % 4 != 1 for w in ws)
    total, types = sum(counts.values()), len(counts)
    for i, words in tokens_of.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i].score < 0
    assert hidden_markov.score_texts(empty, F.lit(True)).count() == 0


def test_forward_recursion_equals_sum_over_state_paths():
    import numpy as np

    words = hidden_markov.Vocabulary(np.arange(3, dtype=np.uint64), np.array([5, 3, 2]), 12, 5, 1)
    model = hidden_markov.first_guess(words, states=2)
    symbols = np.array([0, 2, 1, 4, 3, 4])
    total = [0.0, 0.0]
    for text, run in enumerate((symbols[:4], symbols[4:])):
        for path in itertools.product(range(2), repeat=len(run)):
            p = model.start[path[0]] * model.emits[run[0], path[0]]
            for before, state, symbol in zip(path, path[1:], run[1:]):
                p *= model.moves[before, state] * model.emits[symbol, state]
            total[text] += p
    assert hidden_markov.likelihood(model, symbols, np.array([0, 4, 6])) == pytest.approx(np.log10(total))


def test_training_follows_whole_texts():
    import numpy as np

    words = hidden_markov.Vocabulary(np.arange(3, dtype=np.uint64), np.array([5, 3, 2]), 12, 5, 1)
    model = hidden_markov.first_guess(words, states=2)
    rng = random.Random(2)
    runs = [[*(rng.randrange(4) for _ in range(n)), 4] for n in (200, 0, 6, 90)]
    firsts, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((5, 2))
    for run in runs:
        ahead, behind = [model.start * model.emits[run[0]]], [np.ones(2)]
        for symbol in run[1:]:
            ahead.append(ahead[-1] @ model.moves * model.emits[symbol])
        for symbol in run[:0:-1]:
            behind.insert(0, model.moves @ (model.emits[symbol] * behind[0]))
        whole = ahead[-1].sum()
        firsts += ahead[0] * behind[0] / whole
        for t, symbol in enumerate(run):
            emits[symbol] += ahead[t] * behind[t] / whole
            if t:
                moves += np.outer(ahead[t - 1], model.emits[symbol] * behind[t]) * model.moves / whole
    found = hidden_markov.expected_counts(model, np.concatenate(runs).astype(np.int32), np.cumsum([0, *map(len, runs)]))
    assert found.moves.sum() == pytest.approx(sum(len(run) - 1 for run in runs), rel=1e-5)
    for got, expected in ((found.start, firsts), (found.moves, moves), (found.emits, emits)):
        assert got == pytest.approx(expected, rel=1e-4)


def test_every_training_pass_reads_all_texts(spark, monkeypatch):
    read, one_pass = [], hidden_markov.baum_welch

    def counted(texts, *model):
        read.append(texts.count())
        return one_pass(texts, *model)

    monkeypatch.setattr(hidden_markov, "baum_welch", counted)
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("w"), F.col("id") % 7, F.lit(" ")), 1000).alias("text"))
    assert hidden_markov.score_texts(documents, F.lit(True)).count() == 3000
    assert len(read) > 1 and set(read) == {3000}


def test_benchmark_text(spark, documents, texts, empty):
    long = texts[70].split() if len((texts[70] or "").split()) > 20 else texts[78].split()
    items = [("q1", " ".join(long[3:18])), ("q2", "ONE, two!"), ("q3", ""), ("q4", None), (None, "one two"), ("q5", "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = {r.doc_id: r for r in decontaminate.find_benchmark_text(documents, benchmark).collect()}
    for i, text in texts.items():
        words, hit, ids = pattern.findall(lower(text)), set(), set()
        for item, body in items:
            item_words = pattern.findall(lower(body))
            for a in range(max(1, len(item_words) - 9) if item_words else 0):
                window = item_words[a : a + 10]
                for b in range(len(words) - len(window) + 1):
                    if words[b : b + len(window)] == window:
                        hit |= set(range(b, b + len(window)))
                        ids |= {item} - {None}
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(ids))
    assert any(r.n_hit for r in found.values())
    assert decontaminate.remove_contaminated(documents, benchmark.limit(0)).count() == len(texts)
    assert decontaminate.find_benchmark_text(empty, benchmark).count() == 0


def test_source_mix(documents, texts, empty):
    rows = mixing.mix_sources(documents).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    source = {i: i % 3 for i in texts}
    for k in range(3):
        own = [r for r in rows if source[r.doc_id] == k]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.times for r in own) - own[0].target) <= max(r.size for r in own)
        assert max(r.times for r in own) <= 3
    assert sum({source[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(rows) == sorted(mixing.mix_sources(documents.repartition(2)).collect())
    assert mixing.mixed_documents(documents).columns == documents.columns
    assert mixing.mix_sources(empty).count() == 0


def test_token_counts_and_cache(spark, documents, texts, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = str(tmp_path / "counts")
    odd = documents.unionByName(spark.createDataFrame([(900, "a <|endoftext|> b", "", "", 0, "")], SCHEMA))
    library = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in [*texts.items(), (900, "a <|endoftext|> b")]}
    for _ in range(2):
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(odd, path, cache).collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts.values()}) + 1
    assert tokens.count_tokens(empty, path, cache).count() == 0


def test_personal_data(spark):
    text = "Zoë: write to a.b@mail.example.org, host 10.0.255.1 not 10.0.256.1, card 4111 1111 1111 1111, call +44 (20) 7946-0958, IBAN GB82 WEST 1234 5698 7654 32"
    rows = [(1, text), (2, None), (3, ""), (4, "4111 1111 1111 1112 and a@b"), (5, "123-45-6789"), (6, "ssn 123-45-6789")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in pii.find_personal_data(documents).collect()}
    assert [(k, text[a:b]) for k, a, b in found[1]] == [
        ("email", "a.b@mail.example.org"),
        ("ip", "10.0.255.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+44 (20) 7946-0958"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert [found[i] for i in range(2, 6)] == [[], [], [], []]
    assert found[6] == [("national_id", 4, 15)]
    redacted = {r.doc_id: r.t for r in documents.select("doc_id", pii.redact_text(F.col("text")).alias("t")).collect()}
    assert redacted[6] == "ssn <NATIONAL_ID>" and redacted[2] is None


def test_personal_data_among_other_words():
    # Account and identity numbers are made up for the test or taken from public examples.
    account, other = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    for text in (f"{account} BIC NWBKGB2L", f"PAY {account} 2024 EUR", f"{account} {other}", f"{account} Bic", f"AB12 CDEF {account}"):
        assert account in [text[a:b] for kind, a, b, _ in pii.personal_spans(text) if kind == "iban"]
    assert [kind for kind, *_ in pii.personal_spans(f"{account} {other}")].count("iban") == 2
    assert [s[:3] for s in pii.personal_spans("123-45-6789 is my SSN")] == [("national_id", 0, 11)]


def test_toxicity_learns_a_word(spark, empty):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words, toxic = sentence(rng, 30), i % 3 == 0
        if toxic:
            words[rng.randrange(30)] = "nasty"  # a made-up mark of toxic texts
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame([*rows, (None, None, None), (601, None, 0)], "doc_id bigint, text string, toxic int")
    model = toxicity.train_on_labels(labelled.select("doc_id", "text"), labelled.where("doc_id < 400").select("doc_id", "toxic"))
    scored = labelled.where("doc_id >= 400").select("toxic", toxicity.toxicity(model, F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r.score <= 1 for r in scored)
    nothing = toxicity.train_on_labels(empty, labelled.select("doc_id", "toxic").limit(0))
    assert labelled.select(toxicity.toxicity(nothing, F.col("text")).alias("s")).where("s != 0").count() == 0


def test_very_long_runs_of_digits_and_white_space(spark):
    import os

    digits = spark.createDataFrame([(1, "7" * 1_000_000 + " 10.0.0.1 "), (2, "1." * 200_000)], "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, s.start) for s in r.found] for r in pii.find_personal_data(digits).collect()}
    assert found[1] == [("ip", 1_000_001)] and len(found[2]) == 50_000
    spaces = spark.createDataFrame([(1, "a" + " " * 1_100_000), (2, "a b")], "doc_id bigint, text string")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if os.path.exists(path):
        counts = {r.doc_id: r.n_tokens for r in tokens.count_tokens(spaces, path).collect()}
        assert counts[2] == 2 and counts[1] == len(tokens.Tokenizer.from_file(path).encode("a" + " " * 1_100_000, add_special_tokens=False))


def test_quality_weights_decide_what_is_drawn(spark):
    rows = [(i, "w " * 10, "en", ("a", "b")[i % 2], 20, "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 < 2), 0) for i in range(4000)], "doc_id bigint, quality int, toxic int")
    weighed = mixing.with_quality(docs, labels)
    # Source a gets two thirds of its size and b four thirds.
    found = mixing.mix_sources(weighed, mixing.Mix(quality="quality_weight")).collect()
    taken = Counter((r.doc_id % 2, r.doc_id % 4 < 2) for r in found for _ in range(r.times))
    assert taken[0, True] > 1.5 * taken[0, False] and taken[1, True] > 1.3 * taken[1, False]
    small = mixing.mix_sources(weighed.withColumn("quality_weight", F.lit(0.01)), mixing.Mix(quality="quality_weight")).collect()
    for mix in (found, small):
        for source in (0, 1):
            of = [r for r in mix if r.doc_id % 2 == source]
            assert sum(r.size * r.times for r in of) == pytest.approx(of[0].target, abs=10)
    assert mixing.mixed_documents(weighed, mixing.Mix(quality="quality_weight")).columns == docs.columns
    # Weighed after measuring, the same documents are drawn.
    assert sorted(mixing.mix_sources(docs, mixing.Mix(labels=labels)).collect()) == sorted(found)
    assert mixing.mixed_documents(docs, mixing.Mix(labels=labels)).columns == docs.columns


def test_pipeline_on_a_small_folder(spark, tmp_path):
    """Made-up documents: copies, a benchmark passage, a toxic text and an address among clean ones."""
    import corpus_pipeline

    rng = random.Random(12)
    texts = {i: " ".join(sentence(rng, 60, 5000)) for i in range(200)}
    texts |= {i: " ".join(sentence(rng, 50, 5000)) + " vile" * 10 for i in range(200, 260)}
    passage = " ".join(sentence(rng, 12, 5000))
    texts |= {300: texts[0], 301: texts[1] + " " + passage, 302: texts[2] + " write to a.b@example.org"}
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in range(250)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).persist()
        left.append({r.doc_id for r in docs.collect()})
    assert not left[0] & set(range(200, 260)) and left[0] >= set(range(200))
    assert len(left[1] & {0, 300}) == 1 and len(left[0] - left[1]) <= 3
    assert 301 not in left[2]
    assert left[3] == left[2] and left[4] == left[3]
    assert not docs.where("text like '%example.org%'").count()


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (0, 1, 60, 60, 0, 900, 2500, 0)]
    edges = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    sketches = shingle_join._sketches(np.concatenate(sets), edges)
    for i, x in enumerate(sets):
        for j, y in enumerate(sets):
            differing = sum((a ^ b).bit_count() for a, b in zip(sketches[i].view(np.uint64).tolist(), sketches[j].view(np.uint64).tolist()))
            assert differing <= len(np.setxor1d(x, y)) and (i != j or differing == 0)


@pytest.mark.skipif(not os.path.exists("/proc/self/smaps_rollup"), reason="memory can't be read here")
def test_reading_texts_gives_freed_memory_back():
    code = """
import re
import numpy as np, pyarrow as pa
from barlake.llm.words import chunks
def held():
    return int(re.search(r"Anonymous:\\s+(\\d+)", open("/proc/self/smaps_rollup").read())[1]) >> 10
parts = [np.ones(8_000) for _ in range(4_000)]
last = np.ones(8_000)  # lies behind the others, which keeps their memory from shrinking by itself
del parts
before = held()
list(chunks(pa.array(["one text", None])))
print(before - held())
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    assert int(done.stdout) > 150
