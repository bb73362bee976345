"""Exact top-k search by inner product, with a uniform threshold in three phases.

Vectors become whole numbers, so a score is exact. It is a sum of parts, one for each
slice of the dimensions, and every slice ranks the vectors in a list of its own.

1. Every block of vectors gathers its local lists: for each query the best of each slice,
   resolved to whole scores. The k-th best of all these is a cutoff that the final k reach.
2. The cutoff travels with its query to every block. A score reaches it only if some slice
   reaches an equal share of it, so the entries that do are sufficient.
3. Only those are resolved to whole scores, and those below the cutoff go.

Queries and vectors meet in blocks, whose scores are one matrix product. No block holds more
than ``BLOCK_ROWS`` vectors or answers with more than k rows a query, whatever the number of
equal vectors.

Among equal scores the smaller id comes first. A vector that is null, or holds a null or
non-finite component, takes no part, nor does one without an id. A query isn't compared with
vectors of its own id or of another length. Repeated rows count each; a repeated query is
answered once. Whole numbers are exact while a score stays below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.plans.sinks import write_job_table

SCALE = 1024
SLICES = 2
BLOCK_ROWS = 8192
#: Queries whose scores against one block are held at once.
_STEP = 512

_BLOCK = "ids binary, vectors binary"
_ENTRY = "block bigint, query int, query_id bigint, vec_id bigint, score bigint"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length each, as blocks of ids and of whole numbers."""
    waiting: dict[int, tuple[list[int], list[np.ndarray]]] = {}

    def block(length: int) -> pa.RecordBatch:
        ids, vectors = waiting.pop(length)
        return pa.RecordBatch.from_pydict({"ids": [np.array(ids, np.int64).tobytes()], "vectors": [np.array(vectors).tobytes()]})

    for batch in batches:
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            whole = np.floor(SCALE * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
            ids, vectors = waiting.setdefault(len(whole), ([], []))
            ids.append(vec_id)
            vectors.append(whole)
            if len(ids) == BLOCK_ROWS:
                yield block(len(whole))
    for length in list(waiting):
        yield block(length)


def _blocks(vectors: DataFrame, job: str) -> DataFrame:
    packed = vectors.mapInArrow(_pack, _BLOCK).withColumn("block", F.monotonically_increasing_id())
    return write_job_table(packed, job)


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.float64).reshape(len(numbers), -1)


def _parts(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Each slice's share of every score."""
    cuts = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])]


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indexes of each query's k best entries."""
    order = np.lexsort((vec_id, -score, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _top_of_slices(parts: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and vector of the entries that are among the k + 1 best of a slice; one of them may be the query itself."""
    count = parts[0].shape[1]
    most = min(k + 1, count)
    tops = np.sort(np.hstack([np.argpartition(p, count - most, axis=1)[:, count - most :] for p in parts]), axis=1)
    new = np.ones(tops.shape, bool)
    new[:, 1:] = tops[:, 1:] != tops[:, :-1]
    return np.nonzero(new)[0], tops[new]


def _meet(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best entries of each pair of blocks; with cutoffs, those only that reach them."""
    for batch in batches:
        for row in range(batch.num_rows):
            pair = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            query_ids, queries = _unpack(pair["query_ids"], pair["queries"])
            vec_ids, vectors = _unpack(pair["ids"], pair["vectors"])
            if queries.shape[1] != vectors.shape[1]:
                continue
            cutoffs = np.full(len(query_ids), -np.inf)
            for known in pair.get("cutoffs") or []:
                cutoffs[known["query"]] = known["score"]
            for start in range(0, len(query_ids), _STEP):
                parts = _parts(queries[start : start + _STEP], vectors)
                if "cutoffs" in pair:
                    share = cutoffs[start : start + _STEP, None] / SLICES
                    query, at = np.nonzero(np.logical_or.reduce([p >= share for p in parts]))
                else:
                    query, at = _top_of_slices(parts, k)
                score = sum(p[query, at] for p in parts)
                query += start
                kept = (query_ids[query] != vec_ids[at]) & (score >= cutoffs[query])
                query, at, score = query[kept], at[kept], score[kept]
                best = _best(query, vec_ids[at], score, k)
                query, at = query[best], at[best]
                columns = (np.full(len(best), pair["block"]), query.astype(np.int32), query_ids[query], vec_ids[at], score[best].astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "query", "query_id", "vec_id", "score"])


def _ranked(entries: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best vectors for every query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``is_query`` tells which rows are queries; all rows are searched.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & finite)
    pair = [F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    queries = _blocks(usable.where(is_query).select(*pair).distinct(), "top-k-queries")
    queries = queries.withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
    rows = _blocks(usable.select(*pair), "top-k-vectors").drop("block")

    lists = queries.crossJoin(rows).mapInArrow(lambda pairs: _meet(pairs, k), _ENTRY)
    last = _ranked(lists, k).where(F.col("rank") == k)
    cutoffs = last.groupBy("block").agg(F.collect_list(F.struct("query", "score")).alias("cutoffs"))
    entries = queries.join(cutoffs, "block", "left").crossJoin(rows).mapInArrow(lambda pairs: _meet(pairs, k), _ENTRY)
    return _ranked(entries, k).select("query_id", "rank", "vec_id", "score")
