"""Documents that don't look like the others of their language and source.

Fixed rules come first: a text of few words, or one that mostly repeats itself, fails. The
others are judged together. Each text gives a vector of statistics: how long its words are, and
which shares of it are capitals, symbols, other punctuation, repeated lines and repeated words.
For every language and source the centre and spread of these vectors are estimated robustly, by
the minimum covariance determinant: the three quarters of the texts that lie closest together,
so that junk has no say in what is normal. Texts too far from the centre, by Mahalanobis
distance, are rejected.

Estimation starts from medians and repeats concentration steps: distances from the last estimate,
then mean and covariance of the closest texts. A step adds up vectors and their products by
group and range of distances, so Spark combines rows early and a group may have any number of them.

Shares of characters scatter the more the larger they are; their square roots scatter alike and
are compared instead. A statistic that hardly varies in a group, or a group of few texts, would
turn small differences into large distances; every spread is therefore at least ``LEAST_SPREAD``.

A null text has no words and fails. Null languages and sources are groups of their own. Repeated
rows are judged like others, each for itself. An empty table gives no rows; columns that are
not named in the arguments are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.words import SPACED, chunks, combine, mix, runs_within, word_bounds, word_hashes
from barlake.plans.sinks import write_job_table

#: Fewer words than this, or a larger share of repeated words, fail whatever the others look like.
LEAST_WORDS = 10
MOST_REPEATED = 0.2
#: Words in a row that count as repeated when they occur again.
WINDOW = 5

#: Share of a group's texts that the estimates describe.
CORE = 0.75
#: The least standard deviation of a statistic within a group.
LEAST_SPREAD = 0.05
#: Distances beyond this many standard deviations reject a text.
MOST_DISTANCE = 5.5
_STEPS = 4
#: Squared distances are counted in ranges of this ratio; the core ends where a range does.
_RANGE = 1.1
#: The covariance of all texts is this much that of the closest three quarters, if six statistics are normal.
_CORE_TO_ALL = 1.4
#: One repeated line says little in a text of a few; shares of lines are taken as if there were so many more.
_FEW_LINES = 10

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_punctuation"]
STATISTICS = ["word_length", "capitals", "symbols", "punctuation", "dup_lines", "repeat_words"]


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_PUNCTUATION = _bytes("!\"'()+,-./:;=?@[\\]^_`{}~")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_NEWLINE = _bytes("\n")
#: Bytes that begin a character.
_FIRST = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def _repeats(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for all but one of the equal items of a text, and for all of them."""
    texts = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    keys = hashes ^ mix(texts + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]], shared[order[:-1]] = same, same
    return again, again | shared


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each text of one run of bytes."""
    starts, ends, firsts = word_bounds(data, offsets, SPACED)
    in_word = ~SPACED[data]
    out = {
        "n_words": np.diff(firsts),
        "word_chars": _per_text(in_word & _FIRST[data], offsets),
        "n_symbols": _per_text(_SYMBOLS[data], offsets),
        "n_capitals": _per_text(_CAPITALS[data], offsets),
        "n_punctuation": _per_text(_PUNCTUATION[data], offsets),
    }
    line_starts, line_ends, first_lines = word_bounds(data, offsets, _NEWLINE)
    running = np.concatenate(([0], np.cumsum(in_word)))
    spoken = running[line_ends] > running[line_starts]
    lines_before = np.concatenate(([0], np.cumsum(spoken)))
    first_lines = lines_before[first_lines]
    again, _ = _repeats(word_hashes(data, line_starts[spoken], line_ends[spoken], fold=False), first_lines)
    out["n_lines"], out["n_dup_lines"] = np.diff(first_lines), _per_text(again, first_lines)

    windows = runs_within(firsts, WINDOW)
    hashes = combine(word_hashes(data, starts, ends, fold=False), WINDOW)[windows]
    per_text = np.concatenate(([0], np.cumsum(np.maximum(np.diff(firsts) - WINDOW + 1, 0))))
    repeated = windows[_repeats(hashes, per_text)[1]]
    covered = np.zeros(len(starts), bool)
    for k in range(WINDOW):
        covered[repeated + k] = True
    out["n_repeat_words"] = _per_text(covered, firsts)
    return out


_COUNTS_TYPE = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">"


def _count_batch(texts: pa.Array) -> pa.Array:
    parts = [_counts(data, offsets) for _, _, data, offsets in chunks(texts, 1 << 20)]
    columns = [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64()) for c in COUNTS]
    return pa.StructArray.from_arrays(columns, COUNTS)


def text_counts(text: Column) -> Column:
    """Words, characters in words, symbols, repeated lines and words, lines, capitals and other punctuation of each text."""
    return F.arrow_udf(_count_batch, _COUNTS_TYPE)(text)


def _statistics() -> list[Column]:
    def share(part: str, whole: str, more: int = 0) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole) + more), F.lit(0.0))

    return [
        F.log(F.greatest(share("word_chars", "n_words"), F.lit(1.0))).alias("word_length"),
        F.sqrt(share("n_capitals", "word_chars")).alias("capitals"),
        F.sqrt(share("n_symbols", "word_chars")).alias("symbols"),
        F.sqrt(share("n_punctuation", "word_chars")).alias("punctuation"),
        share("n_dup_lines", "n_lines", _FEW_LINES).alias("dup_lines"),
        share("n_repeat_words", "n_words").alias("repeat_words"),
    ]


def _off_centre() -> list[Column]:
    return [F.col(s) - F.col("centre")[i] for i, s in enumerate(STATISTICS)]


def _squared_distance() -> Column:
    """From the group's ``centre``; ``scale`` holds the rows of the matrix that gives its core unit spread."""
    off, k = _off_centre(), len(STATISTICS)
    rows = [sum((F.col("scale")[i * k + j] * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(k)]
    return sum((r * r for r in rows), F.lit(0.0))


def _first_estimate(texts: DataFrame) -> DataFrame:
    """Medians, and spreads from the middle half, of each group."""
    quartiles = [F.percentile_approx(s, [0.25, 0.5, 0.75], 1000).alias(s) for s in STATISTICS]
    # Half the distance between quartiles is 0.6745 standard deviations of normal values.
    spreads = [F.greatest((F.col(s)[2] - F.col(s)[0]) / 1.349, F.lit(LEAST_SPREAD)) for s in STATISTICS]
    scale = [1 / spreads[i] if i == j else F.lit(0.0) for i in range(len(spreads)) for j in range(len(spreads))]
    return texts.groupBy("group").agg(*quartiles).select("group", F.array(*(F.col(s)[1] for s in STATISTICS)).alias("centre"), F.array(*scale).alias("scale"))


def _scales(covariances: pa.Array) -> pa.Array:
    """For each covariance matrix the inverse of its Cholesky factor, spreads being ``LEAST_SPREAD`` at least."""
    k = len(STATISTICS)
    matrices = np.array(covariances.to_pylist(), float).reshape(-1, k, k)
    factors = np.linalg.cholesky(matrices * _CORE_TO_ALL + np.eye(k) * LEAST_SPREAD**2)
    return pa.array(np.linalg.inv(factors).reshape(-1, k * k).tolist(), pa.list_(pa.float64()))


def _concentrated(texts: DataFrame, estimate: DataFrame) -> DataFrame:
    """One concentration step: centre and scale of the texts closest to the last estimate, by group."""
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    near = texts.join(estimate, "group").withColumn("range", F.floor(F.log(_squared_distance() + 1e-6) / np.log(_RANGE)))
    off = _off_centre()
    sums = [F.sum(off[i]).alias(f"s{i}") for i in range(k)] + [F.sum(off[i] * off[j]).alias(f"p{i}_{j}") for i, j in pairs]
    ranges = near.groupBy("group", "centre", "range").agg(F.count(F.lit(1)).alias("n"), *sums)
    closer = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    core = ranges.select("*", F.coalesce(F.sum("n").over(closer), F.lit(0)).alias("closer"), F.sum("n").over(Window.partitionBy("group")).alias("all")).where(F.col("closer") < CORE * F.col("all"))
    names = ["n", *(f"s{i}" for i in range(k)), *(f"p{i}_{j}" for i, j in pairs)]
    total = core.groupBy("group", "centre").agg(*(F.sum(c).alias(c) for c in names))
    mean = [F.col(f"s{i}") / F.col("n") for i in range(k)]
    covariance = F.array(*(F.col(f"p{max(i, j)}_{min(i, j)}") / F.col("n") - mean[i] * mean[j] for i in range(k) for j in range(k)))
    return total.select("group", F.array(*(F.col("centre")[i] + mean[i] for i in range(k))).alias("centre"), F.arrow_udf(_scales, "array<double>")(covariance).alias("scale"))


def judge_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed`` by the fixed rules, ``distance`` and ``kept``.

    ``distance`` is the Mahalanobis distance from the core of the document's language and
    source, null for documents that fail the fixed rules. Only documents with ``kept`` are
    like the others.
    """
    # Each language and source is one group; a null is left out of the text, so it equals no name.
    group = F.to_json(F.struct(F.col(lang).alias("lang"), F.col(source).alias("source")))
    counted = documents.select(F.col(doc_id).alias("doc_id"), group.alias("group"), text_counts(F.col(text)).alias("counts")).select("doc_id", "group", "counts.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    # Counts are small next to the texts; every step below reads them instead.
    texts = write_job_table(counted.select("*", failed.alias("base_failed"), *_statistics()), "text-statistics")
    judged = texts.where(~F.col("base_failed"))
    estimate = write_job_table(_first_estimate(judged), "text-cores")
    for _ in range(_STEPS):
        estimate = write_job_table(_concentrated(judged, estimate), "text-cores")
    distance = F.when(~F.col("base_failed"), F.sqrt(_squared_distance()))
    measured = texts.join(estimate, "group", "left").withColumn("distance", distance)
    return measured.select("doc_id", *COUNTS, "base_failed", "distance", F.coalesce(F.col("distance") <= MOST_DISTANCE, F.lit(False)).alias("kept"))
