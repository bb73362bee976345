"""The tree of shared beginnings of conversations.

Conversations that begin alike can share the work on their common turns. Each distinct
beginning is a node of a tree: the root has no turns, a node's children are the beginnings
that are one turn longer. For every node the tree tells how many conversations pass through
it and what sharing its turns saves.

Turns are reduced to digests, and conversations are sorted by their sequences of digests. In
that order the conversations of a node are neighbours. How many turns each has in common with
the one before it is kept in a sparse table, which gives the least of any range at once. For
every prefix that a conversation introduces, two binary searches in that table find the first
and the last conversation that share it, each on its own. Sums over that range are differences
of running totals. A range may go on in the next batch of rows; its parts are added up by node.

Turns stand in order of their numbers, null first, then of role and digest; a null role or text
is empty. Every row is a turn, also a repeated one. Rows without a conversation id belong to
none. An empty table gives no nodes, one that has only conversations without turns a root.
Equal conversations end at one node. Columns that are not named in the arguments are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.words import mix
from barlake.sources.tables import work_dir

_PARTS = "depth bigint, node_a bigint, node_b bigint, parent_a bigint, parent_b bigint, conv_id bigint, n_convs bigint, n_leaves bigint, saved_bytes bigint"
_NODE = ["depth", "node_a", "node_b"]
_TURNS_AT_ONCE = 1 << 16


def _sequences(turns: DataFrame, ids: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: digests of its turns and the bytes of their texts, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    said = F.struct(F.col(turn).alias("turn"), role.alias("role"), F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("digest"), F.octet_length(text).cast("bigint").alias("bytes"))
    rows = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), said.alias("said"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(conv_id).cast("bigint").alias("conv_id")), allowMissingColumns=True)
    grouped = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return grouped.select("conv_id", F.col("said.digest").alias("turns"), F.col("said.bytes").alias("bytes"))


def _shared_turns(a: str, b: str) -> F.Column:
    """With how many equal turns two sequences begin."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def _shared_across_partitions(ordered: DataFrame) -> dict[int, int]:
    """For each partition with rows, the turns that its first conversation shares with the one before it."""
    ends = ordered.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    # One row per partition, however many conversations there are.
    before = ends.withColumn("before", F.lag("last").over(Window.orderBy("part")))
    return dict(before.select("part", F.when(F.col("before").isNull(), -1).otherwise(_shared_turns("first", "before"))).orderBy("part").collect())


class _Sequences:
    """The conversations of one batch as flat arrays: all turns in a row, and where each conversation begins."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["conv_id"].to_numpy()
        self.lengths = pc.list_value_length(batch["turns"]).to_numpy().astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))
        self.digests = np.frombuffer(b"".join(batch["turns"].flatten().to_pylist()), np.uint64).reshape(-1, 2)
        self.sizes = self._running(batch["bytes"].flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        depths = np.arange(self.starts[-1]) - np.repeat(self.starts[:-1], self.lengths)
        salt = mix(depths.astype(np.uint64) + np.uint64(1))[:, None]
        self.prefixes = np.stack([self._running(lane) for lane in mix(self.digests ^ salt).T], axis=1).view(np.int64)

    def _running(self, values: np.ndarray) -> np.ndarray:
        """Totals of each conversation's first values."""
        totals = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)))
        return totals[1:] - np.repeat(totals[self.starts[:-1]], self.lengths)

    def turns(self, row: int) -> np.ndarray:
        return self.digests[self.starts[row] : self.starts[row + 1]]

    def at(self, values: np.ndarray, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """The running value of each row at a depth; zero at the root."""
        if not len(values):
            return np.zeros((len(rows), *values.shape[1:]), values.dtype)
        found = values[np.minimum(self.starts[rows] + np.maximum(depths, 1) - 1, len(values) - 1)]
        found[depths <= 0] = 0
        return found

    def shared_with_previous(self) -> np.ndarray:
        """For every conversation but the first, the turns that it shares with the one before it."""
        common = np.minimum(self.lengths[1:], self.lengths[:-1])
        begins = np.cumsum(common) - common
        steps = np.arange(common.sum()) - np.repeat(begins, common)
        here, there = (np.repeat(s, common) + steps for s in (self.starts[1:-1], self.starts[:-2]))
        differing = np.append(np.flatnonzero((self.digests[here] != self.digests[there]).any(axis=1)), len(steps))
        return np.minimum(differing[np.searchsorted(differing, begins)] - begins, common) if len(common) else common


class _RangeMinimum:
    """The least value of any range of an array, from tables for ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included; neither is empty."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            here = level == k
            table = self.levels[k]
            out[here] = np.minimum(table[first[here]], table[last[here] - (1 << int(k)) + 1])
        return out


def _furthest(shared: _RangeMinimum, rows: np.ndarray, depths: np.ndarray, limit: int, step: int) -> np.ndarray:
    """The conversation furthest from each row, upwards or downwards, to which all share ``depths`` turns."""
    near, far = np.zeros(len(rows), np.int64), np.abs(limit - rows)
    while (open_ := near < far).any():
        middle = (near + far + 1) // 2
        others = rows + step * middle
        ok = np.zeros(len(rows), bool)
        first, last = np.minimum(rows, others)[open_] + 1, np.maximum(rows, others)[open_]
        ok[open_] = shared.least(first, last) >= depths[open_]
        near, far = np.where(open_ & ok, middle, near), np.where(open_ & ~ok, middle - 1, far)
    return rows + step * near


def _node_parts(batch: _Sequences, before: int, after: int) -> dict[str, np.ndarray]:
    """What the conversations of one batch add to every node that they pass through.

    ``before`` and ``after`` are the turns shared with the conversations around the batch, -1 if there is none.
    """
    n = len(batch.ids)
    shared = np.concatenate(([before], batch.shared_with_previous()))
    leaf_ends = np.concatenate((shared[1:], [after])) < batch.lengths
    # Every conversation proposes the prefixes that it doesn't share with the one before it in this batch.
    new = batch.lengths - np.concatenate(([-1], shared[1:]))
    rows = np.repeat(np.arange(n), new)
    depths = batch.lengths[rows] - (np.repeat(np.cumsum(new), new) - np.arange(new.sum()) - 1)
    table = _RangeMinimum(shared)
    first, last = _furthest(table, rows, depths, 0, -1), _furthest(table, rows, depths, n - 1, 1)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return sums[last + 1] - sums[first]

    # Sharing saves each conversation the bytes that it has in common with the one before it, below this node.
    common = batch.at(batch.sizes, np.arange(n), shared)
    above = batch.at(batch.sizes, rows, depths - 1)
    opens = shared[first] < depths
    members = last - first + 1
    saved = total(common) - members * above - np.where(opens, common[first] - above, 0)
    node, parent = batch.at(batch.prefixes, rows, depths), batch.at(batch.prefixes, rows, depths - 1)
    return {
        "depth": depths, "node_a": node[:, 0], "node_b": node[:, 1], "parent_a": parent[:, 0], "parent_b": parent[:, 1],
        "conv_id": _RangeMinimum(batch.ids).least(first, last), "n_convs": members, "n_leaves": total(leaf_ends), "saved_bytes": saved,
    }


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differing = np.flatnonzero((a[:n] != b[:n]).any(axis=1))
    return int(differing[0]) if len(differing) else n


def _end_digests(ordered: DataFrame) -> DataFrame:
    """For every node at which conversations end, a digest of their ids in ascending order.

    Ids are read one after the other, so a node may have any number of them.
    """

    def nodes_of(held: list[tuple[list[bytes], str]]) -> pa.RecordBatch:
        turns = [t for t, _ in held]
        rows = {"conv_id": pa.array([0] * len(held)), "turns": pa.array(turns, pa.list_(pa.binary())), "bytes": pa.array([[0] * len(t) for t in turns], pa.list_(pa.int64()))}
        ends = _Sequences(pa.RecordBatch.from_pydict(rows))
        nodes = ends.at(ends.prefixes, np.arange(len(held)), ends.lengths)
        return pa.RecordBatch.from_pydict({"depth": ends.lengths, "node_a": nodes[:, 0], "node_b": nodes[:, 1], "ends_sha256": [sha for _, sha in held]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for b in batches for pair in zip(b["turns"].to_pylist(), b["conv_id"].to_pylist()))
        held, size = [], 0
        for turns, members in groupby(pairs, lambda pair: pair[0]):
            sha, divider = hashlib.sha256(), ""
            for _, conv_id in members:
                sha.update(f"{divider}{conv_id}".encode())
                divider = ","
            held.append((turns, sha.hexdigest()))
            size += len(turns) + 1
            if size > _TURNS_AT_ONCE:
                yield nodes_of(held)
                held, size = [], 0
        if held:
            yield nodes_of(held)

    together = ordered.select("turns", "conv_id").repartition("turns").sortWithinPartitions("turns", "conv_id")
    return together.mapInArrow(digest, "depth bigint, node_a bigint, node_b bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per node: every distinct beginning of the conversations.

    ``ids`` names conversations that count although they may have no turns. A node is named by
    its smallest conversation and its ``depth`` in turns. ``n_leaves`` counts the nodes without
    children below it or itself. ``saved_bytes`` is what its conversations save at and below it
    if each node's last text is kept once. ``ends_sha256`` is over the ids, in ascending order
    and joined by commas, of the conversations that end there. Ids are whole numbers.
    """
    spark = turns.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    sorted_rows = _sequences(turns, ids, conv_id, turn, role, text).repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    # Partitions keep their numbers and order from here on, also when an executor is lost.
    ordered = sorted_rows.withColumn("part", F.spark_partition_id()).checkpoint()
    before = _shared_across_partitions(ordered)
    parts = sorted(before)
    after = {part: before[following] for part, following in zip(parts, parts[1:])}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shared = None, -1
        for batch in chain((b for b in batches if b.num_rows), [None]):
            following = None if batch is None else _Sequences(batch)
            if held is None:
                if following is None:
                    return
                part = batch["part"][0].as_py()
                shared = before[part]
            else:
                next_shared = after.get(part, -1) if following is None else _shared(held.turns(len(held.ids) - 1), following.turns(0))
                yield pa.RecordBatch.from_pydict({c: pa.array(v, pa.int64()) for c, v in _node_parts(held, shared, next_shared).items()})
                shared = next_shared
            held = following

    added = ordered.mapInArrow(measure, _PARTS).groupBy(*_NODE, "parent_a", "parent_b")
    summed = added.agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_bytes"))).checkpoint()
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")]
    children = summed.where("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    described = summed.join(children, _NODE, "left").join(_end_digests(ordered), _NODE, "left")
    above = summed.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return described.join(above, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
