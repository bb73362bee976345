"""Language-model scores of texts by a hidden Markov model over words.

A text is its lower-cased (A-Z) words, which are runs of anything but ASCII white space, and
one end. Hidden states take turns from word to word, and each has its own word frequencies;
in a mixed corpus they come to stand for languages and registers. Every Baum-Welch pass
counts states in all partitions and sums the counts. The forward recursion, scaled at each
word, then gives the exact likelihood of a whole text.

Words that make up more than ``COMMON_SHARE`` of the corpus, at most about a million, have
frequencies of their own in every state; so the model that travels to the executors is
bounded. The others are one class to the states, and share its probability by their counts
in the whole corpus, which a join brings to the texts. A word never seen counts half a time.

Every pass reads all training texts, each as a whole from its first word to its end. So a
language that only a small part of a large corpus is written in counts from the start.

A null or empty text is just its end. Repeated texts count and are scored each. Without
training texts all tokens are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import SPACED, chunks, word_bounds, word_hashes
from barlake.plans.sinks import write_job_table

STATES = 8
COMMON_SHARE = 2.0**-20
PASSES = 6
#: Tokens that training waits for, to put texts of like length together, and those it works on at once; a longer text is worked on alone.
_WAITING, _TOGETHER = 8 << 20, 2 << 20
#: Words counted at once before their counts leave a task.
_COUNTED = 8 << 20
#: Expected occurrences, shared out by overall frequency, that smooth a state's own word counts.
_SMOOTHING = 200.0


@dataclass(frozen=True)
class Vocabulary:
    """The common words' hashes in order and their counts; totals of the training corpus."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    ends: int

    @property
    def rare_tokens(self) -> int:
        return self.tokens - self.ends - int(self.counts.sum())

    @property
    def rare_types(self) -> int:
        return self.types - len(self.words) - (self.ends > 0)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """A number for each word: its place among the common ones, or the next number for all others."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def frequencies(self) -> np.ndarray:
        """Of each symbol: common words, the class of rare ones, the end."""
        counts = np.concatenate((self.counts, [self.rare_tokens, self.ends])) + 0.5
        return counts / counts.sum()


@dataclass(frozen=True)
class States:
    """First-word odds of the states, their transitions, and each symbol's odds in them."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _token_symbols(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each closed by its end, and where each text's begin."""
    parts, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, _, data, offsets in chunks(texts):
        starts, ends, first = word_bounds(data, offsets, SPACED)
        parts.append(np.insert(vocabulary.symbols(word_hashes(data, starts, ends)), first[1:], len(vocabulary.words) + 1))
        sizes.append(np.diff(first) + 1)
    return np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts})

    for batch in batches:
        for _, _, data, offsets in chunks(batch.column(0)):
            starts, ends, _ = word_bounds(data, offsets, SPACED)
            waiting.append(word_hashes(data, starts, ends))
            if sum(map(len, waiting)) >= _COUNTED:
                yield counted()
                waiting = []
    if waiting:
        yield counted()


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word, by its hash, occurs in the first column's texts."""
    counted = texts.mapInArrow(_count_words, "word bigint, n bigint")
    return write_job_table(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def read_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The common words of a table of counts over this many texts."""
    words, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") > (words + texts) * COMMON_SHARE).toPandas()
    hashes = common.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], common.n.to_numpy(np.int64)[order], words + texts, types + (texts > 0), texts)


def _write_symbols(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols, edges = _token_symbols(batch.column(0), vocabulary)
        symbols = symbols.astype(np.int32)
        yield pa.RecordBatch.from_pydict({"symbols": pa.array([symbols[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())})


def write_symbols(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The symbols of the first column's texts, four bytes each, kept as a table for all passes."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    return write_job_table(texts.mapInArrow(lambda batches: _write_symbols(batches, shared.value), "symbols binary"), "text-symbols")


def _like_lengths(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of texts, the longest first, of at most ``_TOGETHER`` tokens or one text."""
    order = np.argsort(-sizes, kind="stable")
    total = np.cumsum(sizes[order])
    first = 0
    while first < len(order):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + _TOGETHER, "right")))
        yield order[first:last]
        first = last


def expected_counts(model: States, symbols: np.ndarray, edges: np.ndarray) -> States:
    """How often each state is expected at first words, before each other state, and with each symbol.

    Texts lie side by side, a column for each, and the recursions go over all that are still open.
    """
    start, moves = model.start.astype(np.float32)[:, None], model.moves.astype(np.float32)
    # A factor common to all states changes no count.
    emits = (model.emits / model.emits.max(1, keepdims=True)).astype(np.float32)
    firsts, pairs, counts = np.zeros(len(start)), np.zeros(moves.shape), np.zeros(model.emits.shape)
    for texts in _like_lengths(np.diff(edges)):
        begins, sizes = edges[texts], edges[texts + 1] - edges[texts]
        still_open = np.searchsorted(-sizes, -np.arange(sizes[0]))
        at = np.concatenate(([0], np.cumsum(still_open))).tolist()
        found = np.empty(at[-1], symbols.dtype)
        ahead, odds = np.empty((2, len(start), at[-1]), np.float32)
        for t, (a, b) in enumerate(zip(at, at[1:])):
            found[a:b] = symbols[begins[: b - a] + t]
            odds[:, a:b] = emits[found[a:b]].T
            state = np.multiply(moves.T @ state[:, : b - a] if t else start, odds[:, a:b], out=ahead[:, a:b])
            scale = state.sum(0)
            state /= scale
            odds[:, a:b] /= scale
        behind = np.ones((len(start), 0), np.float32)
        for t in range(len(at) - 2, 0, -1):
            a, b = at[t], at[t + 1]
            reached, before = odds[:, a:b], ahead[:, at[t - 1] : at[t - 1] + b - a]
            reached[:, : behind.shape[1]] *= behind
            pairs += before @ reached.T
            behind = moves @ reached
            before *= behind
            scale = before.sum(0)  # 1 but for rounding, which would add up in long texts
            before /= scale
            behind /= scale
        firsts += ahead[:, : len(texts)].sum(1, dtype=np.float64)
        for k, weights in enumerate(ahead):
            counts[:, k] += np.bincount(found, weights, len(counts))
    return States(firsts, pairs * model.moves, counts)


def _normal(counts: np.ndarray) -> np.ndarray:
    counts = counts + 1e-3
    return counts / counts.sum(-1, keepdims=True)


def _model(counts: States, frequencies: np.ndarray) -> States:
    """The states that make these counts likeliest, smoothed by the overall frequencies."""
    emits = counts.emits + _SMOOTHING * frequencies[:, None]
    return States(_normal(counts.start), _normal(counts.moves), emits / emits.sum(0))


def first_guess(vocabulary: Vocabulary, states: int = STATES) -> States:
    """States that tend to stay, whose word frequencies differ from the corpus at random."""
    rng = np.random.default_rng(0)
    emits = vocabulary.frequencies()[:, None] * rng.uniform(0.5, 1.5, (len(vocabulary.words) + 2, states))
    even = np.full(states, 1 / states)
    return States(even, 0.98 * np.eye(states) + 0.02 / states, emits / emits.sum(0))


def _pass(batches: Iterator[pa.RecordBatch], model: States, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """The expected counts of one partition: rows of one value a state, numbered from -1 down for all but symbols."""
    total = None
    waiting: list[bytes] = []

    def counted() -> list[np.ndarray]:
        edges = np.concatenate(([0], np.cumsum([len(text) // 4 for text in waiting])))
        found = expected_counts(model, np.frombuffer(b"".join(waiting), np.int32), edges)
        found = [found.start[None], found.moves, found.emits]
        return found if total is None else [x + y for x, y in zip(total, found)]

    size = 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            waiting.append(text)
            size += len(text) // 4
            if size >= _WAITING:
                total = counted()
                waiting, size = [], 0
    if waiting:
        total = counted()
    if total:
        start, moves, emits = total
        seen = np.flatnonzero(emits.any(1))
        rows = np.concatenate((start, moves, emits[seen]))
        at = np.concatenate((np.arange(-1 - len(moves), 0), seen))
        yield pa.RecordBatch.from_pydict({"at": at} | {f"s{k}": rows[:, k] for k in range(rows.shape[1])})


def baum_welch(texts: DataFrame, model: States, vocabulary: Vocabulary) -> States:
    """One pass over all texts, given by their symbols. What comes back has a row for each common word, whatever the corpus."""
    names = [f"s{k}" for k in range(len(model.start))]
    shared = texts.sparkSession.sparkContext.broadcast((model, vocabulary))
    found = texts.mapInArrow(lambda batches: _pass(batches, *shared.value), ", ".join(["at bigint", *(f"{n} double" for n in names)]))
    table = found.groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toPandas().set_index("at")
    counts = np.zeros((1 + len(names) + len(model.emits), len(names)))
    counts[table.index.to_numpy() + 1 + len(names)] = table[names].to_numpy()
    return _model(States(counts[0], counts[1 : 1 + len(names)], counts[1 + len(names) :]), vocabulary.frequencies())


def likelihood(model: States, symbols: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The log10 probability of each text's symbols, by the forward recursion over all texts at once."""
    sizes = np.diff(edges)
    longest_first = np.argsort(-sizes, kind="stable")
    begins, ascending = edges[:-1][longest_first], np.sort(sizes)
    total = np.zeros(len(sizes))
    state = np.tile(model.start, (len(sizes), 1))
    for t in range(sizes.max(initial=0)):
        open_texts = len(sizes) - int(np.searchsorted(ascending, t, "right"))
        state = (state[:open_texts] @ model.moves if t else state) * model.emits[symbols[begins[:open_texts] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:open_texts] += np.log10(scale)
    out = np.empty(len(sizes))
    out[longest_first] = total
    return out


_SCORES = "struct<n_tokens: bigint, n_rare: bigint, common: double, states: double>"


def _score(texts: pa.Array, model: States, vocabulary: Vocabulary) -> pa.Array:
    """Tokens, rare words, the sum of log10 (count + 0.5) of the others, and the states' log10 probability."""
    symbols, edges = _token_symbols(texts, vocabulary)
    rare = symbols == len(vocabulary.words)
    logs = np.log10(np.concatenate((vocabulary.counts, [0.5, vocabulary.ends])) + 0.5)
    columns = (np.diff(edges), np.add.reduceat(rare.astype(np.int64), edges[:-1]), np.add.reduceat(logs[symbols], edges[:-1]), likelihood(model, symbols, edges))
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_tokens", "n_rare", "common", "states"])


def _rare_words(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for a, b, data, offsets in chunks(batch.column(1)):
            starts, ends, first = word_bounds(data, offsets, SPACED)
            hashes = word_hashes(data, starts, ends)
            rare = vocabulary.symbols(hashes) == len(vocabulary.words)
            columns = (np.repeat(keys[a:b], np.diff(first))[rare], hashes[rare].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_key", "word"])


def _rare_sums(texts: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For every distinct text with rare words, how many of them are known and the sum of their log10 (count + 0.5)."""
    found = texts.mapInArrow(lambda batches: _rare_words(batches, vocabulary), "text_key bigint, word bigint")
    times = found.groupBy("text_key", "word").agg(F.count("*").alias("times"))
    known = times.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    sums = known.groupBy("text_key").agg(
        F.sum("times").alias("n_times"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("rare"),
    )
    return write_job_table(sums, "rare-words")


def score_texts(documents: DataFrame, is_training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the documents that ``is_training`` holds for, and score all.

    For every document its id, ``is_training``, ``n_tokens``, ``n_known`` (those that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by word counts alone, a half
    added to each) and ``score`` (by the model).
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(is_training, F.lit(False)).alias("is_training"))
    training = rows.where("is_training").select("text")
    counts = count_words(training)
    vocabulary = read_vocabulary(counts, training.count())

    model = first_guess(vocabulary)
    if vocabulary.tokens:
        texts = write_symbols(training, vocabulary)
        for _ in range(PASSES):
            model = baum_welch(texts, model, vocabulary)

    shared = documents.sparkSession.sparkContext.broadcast((model, vocabulary))
    scores = F.arrow_udf(lambda texts: _score(texts, *shared.value), _SCORES)
    text_key = F.xxhash64("text").alias("text_key")
    scored = write_job_table(rows.select("doc_id", "is_training", text_key, scores("text").alias("of")).select("doc_id", "is_training", "text_key", "of.*"), "text-scores")
    rare = _rare_sums(rows.select(text_key, "text"), counts, vocabulary)
    return _whole_scores(scored, rare, vocabulary)


def _whole_scores(scored: DataFrame, rare: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    all_words = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.types + 1)))
    rare_words = float(np.log10(vocabulary.rare_tokens + 0.5 * (vocabulary.rare_types + 1)))
    # Copies of a text add up in the rare sums; each has its equal share.
    share = F.coalesce(F.col("n_rare") / F.col("n_times"), F.lit(0.0))
    rare_logs = F.coalesce(F.col("rare") * share, F.lit(0.0))
    known = F.col("n_tokens") - F.col("n_rare") - F.lit(int(vocabulary.ends == 0)) + F.round(F.coalesce(F.col("n_known") * share, F.lit(0.0))).cast("bigint")
    return scored.join(rare, "text_key", "left").select(
        "doc_id",
        "is_training",
        "n_tokens",
        known.alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("common") + rare_logs - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("states") + rare_logs - F.col("n_rare") * rare_words).alias("score"),
    )
