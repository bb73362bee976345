"""Benchmark decontamination: find test questions and answers inside documents.

Texts are normalised to lower-cased words. Every run of ``window`` words of a
benchmark item is a pattern, and so is a whole item of fewer words. One Aho-Corasick
automaton over all patterns scans each normalised document once; its hits are then
mapped to words and characters of the original text.

A null or empty text has no words and is never hit. An item without words matches
nothing. Items that share an id count as one; an item without an id marks the words
it hits but is not listed. Repeated documents are scanned and returned each.
"""

from __future__ import annotations

import functools
import uuid
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import LETTERS, text_bytes, word_bounds

WINDOW = 10
#: One automaton holds patterns of about this many bytes of benchmark text; a larger benchmark is scanned for in parts.
AUTOMATON_BYTES = 4 << 20

_TO_SPACE = bytes(0x20 if LETTERS[b] else b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))
_RESULT = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, end: bigint>>>"


def _words(text: bytes) -> list[bytes]:
    return text.translate(_TO_SPACE).split()


def _patterns(items: list[tuple[str | None, str]], window: int) -> dict[str, tuple[int, frozenset[str]]]:
    """Each pattern, with its number of words and the ids of the items that hold it."""
    found: dict[str, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
    for item, text in items:
        words = _words(text.encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i : i + window]
            key = f" {b' '.join(run).decode('latin-1')} "
            found[key] = (len(run), found[key][1] | ({item} if item is not None else set()))
    return {key: (length, frozenset(ids)) for key, (length, ids) in found.items()}


class Benchmark:
    """Benchmark texts in parts, each small enough for one automaton."""

    def __init__(self, parts: list[list[tuple[str | None, str]]], window: int):
        self.key, self.parts, self.window = uuid.uuid4().hex, parts, window


@functools.lru_cache(maxsize=1)
def _automaton(key: str, part: int, shared: Broadcast) -> ahocorasick.Automaton:
    """The automaton of one part; a worker keeps the last one that it built."""
    built = ahocorasick.Automaton()
    for pattern, value in _patterns(shared.value.parts[part], shared.value.window).items():
        built.add_word(pattern, value)
    built.make_automaton()
    return built


def _original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Code points from the first to the last character of each run of hit words."""
    data, offsets = text_bytes(pa.array([text]))
    starts, ends, _ = word_bounds(data, offsets, LETTERS)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in edges.reshape(-1, 2)]


def _scan(texts: pa.Array, shared: Broadcast) -> pa.Array:
    rows = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    words = [0] * len(rows)
    hits: dict[int, np.ndarray] = {}
    items: dict[int, set[str]] = defaultdict(set)
    for part in range(len(shared.value.parts)):
        automaton = _automaton(shared.value.key, part, shared)
        for i, text in enumerate(rows):
            run = _words(text)
            words[i] = len(run)
            normal = b" %b " % b" ".join(run)
            gaps = None
            for last, (length, ids) in automaton.iter(normal.decode("latin-1")) if len(automaton) else ():
                if gaps is None:
                    gaps = np.flatnonzero(np.frombuffer(normal, np.uint8) == 0x20)
                    hits.setdefault(i, np.zeros(len(run), bool))
                end = int(np.searchsorted(gaps, last))
                hits[i][end - length : end] = True
                items[i] |= ids
    out = [
        {
            "n_words": words[i],
            "n_hit": int(hits[i].sum()) if i in hits else 0,
            "items": sorted(items[i]) if i in hits else [],
            "spans": _original_spans(rows[i].decode(), hits[i]) if i in hits else [],
        }
        for i in range(len(rows))
    ]
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", span)]))


def _parts(benchmark: DataFrame, item_id: str, text: str) -> list[list[tuple[str | None, str]]]:
    parts: list[list[tuple[str | None, str]]] = [[]]
    size = 0
    for item, body in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        if body:
            size += len(body.encode())
            if size > AUTOMATON_BYTES and parts[-1]:
                parts.append([])
                size = len(body.encode())
            parts[-1].append((item, body))
    return parts


def benchmark_hits(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> Callable[[Column], Column]:
    """A function from a text column to what the text shares with the benchmark.

    Its result is a struct: ``n_words``, ``n_hit`` (words inside a pattern that occurs),
    ``items`` (ids of items with an occurring pattern, sorted) and ``spans`` (hit stretches
    of the original text in code points, end exclusive). The benchmark, a set of test
    questions, travels to every executor; its automata are built there, one part at a time.
    """
    shared = benchmark.sparkSession.sparkContext.broadcast(Benchmark(_parts(benchmark, item_id, text), window))

    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, shared)

    return F.arrow_udf(scan, _RESULT)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document, its hits as :func:`benchmark_hits` gives them, beside its id."""
    hits = benchmark_hits(benchmark)
    return documents.select(F.col(doc_id), hits(F.col(text)).alias("hits")).select(doc_id, "hits.*")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that share no pattern with the benchmark, with their columns as they were."""
    return documents.where(benchmark_hits(benchmark)(documents[text])["n_hit"] == 0)
