"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or one optional system turn and then turns of user and
assistant in pairs. Turns are judged by the first fault that they show: blank (nothing but
white space), duplicate (its role and text came earlier), truncated (its last character is
no full stop, exclamation or question mark). Allowed edits are

    K  keep a turn, which costs 0
    R  give it the role that fits, user or assistant: 2
    D  delete it: 3; the only choice for blank and duplicate turns
    I  insert an empty turn of user or assistant: 2

and a truncated turn that stays adds 1. Of equally cheap repairs the one whose letters come
first in ASCII order is taken.

The search is a lightest deduction with an agenda. An item says that the first n turns are
read and which role came last. An edit deduces one item from another and the turn that it
reads, and adds its cost and letter. The lightest item is popped and is final, since no
deduction makes an item lighter; the first sound conversation that is popped is the repair.
Two repairs of the same turns at the same cost never begin one another, so the order of their
letters survives whatever is appended.

Long conversations are repaired in blocks of turns. Each block is solved from every role
that may precede it, and turns are passed on as soon as all repairs in question agree on
them. Memory thus stays small, but a conversation is read in order by one task.

Turns stand in order of their numbers, null first, then of role and text. A null role or text
is one space. Every row is a turn, so repeated rows are duplicates. Rows with a null
conversation id are one conversation. An empty table gives no edits, and columns that are not
named in the arguments are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The roles that may follow each role, by their initials; "" is the beginning.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: A sound conversation ends with one of these.
_SOUND_ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
#: Going on from one role instead of another never costs more than this: a few inserted turns and a deleted one.
_MOST_BETWEEN_ROLES = 7

_BLOCK = 256
_BATCH = 1000

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "none"


def with_faults(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns with the first ``fault`` of each, every conversation in order within one partition."""
    given = conversations.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).cast("bigint").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("seen") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    counted = given.repartition("conv_id").withColumn("seen", F.row_number().over(same)).withColumn("fault", fault)
    return counted.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen").drop("seen")


def _deductions(last: str, role: str, fault: str) -> Iterator[tuple[int, str, int, str]]:
    """Edits after the role ``last`` with a turn at hand: cost, letter, turns read, role that is last then."""
    yield 3, "D", 1, last
    if fault in (BLANK, DUPLICATE):
        return
    flaw = int(fault == TRUNCATED)
    for new in _FOLLOWS[last]:
        if new == role:
            yield flaw, "K", 1, new
        elif new in _ROLES:
            yield 2 + flaw, "R", 1, new


@lru_cache(1 << 14)
def lightest_edits(turns: tuple[tuple[str, str], ...], last: str = "", to_the_end: bool = True) -> dict[str, tuple[int, str]]:
    """The cheapest repair of these turns, each a role's initial and a fault, after the role ``last``.

    The result maps the role that is last afterwards to cost and letters: only the cheapest
    sound end, or each role that can be last if the conversation goes on.
    """
    agenda, final, goals = [(0, 0, "", last)], set(), {}
    while agenda:
        cost, read, letters, last = heapq.heappop(agenda)
        if (read, last) in final:
            continue
        final.add((read, last))
        if read == len(turns) and (not to_the_end or last in _SOUND_ENDS):
            goals[last] = cost, letters
            if to_the_end:
                break
        edits = [(2, "I", 0, new) for new in _FOLLOWS[last] if new in _ROLES]
        if read < len(turns):
            edits += _deductions(last, *turns[read])
        for extra, letter, more, new in edits:
            heapq.heappush(agenda, (cost + extra, read + more, letters + letter, new))
    return goals


def _repaired(turns: Iterator[dict]) -> Iterator[dict]:
    """The edits of one conversation in order, given its turns with their faults."""
    open_turns: deque[dict] = deque()
    repairs = {"": (0, "")}
    settled = ""

    def passed_on(letters: str) -> Iterator[dict]:
        nonlocal settled
        for letter in letters:
            given = {"turn": None, "role": None, "text": None, "fault": None} if letter == "I" else open_turns.popleft()
            out = {"turn": given["turn"], "given_role": given["role"], "fault": given["fault"], "edit": letter, "cost": 0, "role": None, "text": None}
            if letter == "D":
                out["cost"] = 3
            else:
                initial = given["role"][:1] if letter == "K" else next(r for r in _FOLLOWS[settled] if r in _ROLES)
                out["role"] = given["role"] if letter == "K" else _ROLES[initial]
                out["text"] = given["text"] or ""
                out["cost"] = 2 * (letter != "K") + (given["fault"] == TRUNCATED)
                settled = initial
            yield out

    following = next(turns, None)
    while following is not None:
        block = []
        while following is not None and len(block) < _BLOCK:
            block.append((following["role"][:1], following["fault"]))
            open_turns.append(following)
            following = next(turns, None)
        longer: dict[str, tuple[int, str]] = {}
        for last, (cost, letters) in repairs.items():
            for new, (more, added) in lightest_edits(tuple(block), last, following is None).items():
                found = cost + more, letters + added
                longer[new] = min(longer.get(new, found), found)
        cheapest = min(cost for cost, _ in longer.values())
        repairs = {last: r for last, r in longer.items() if r[0] <= cheapest + _MOST_BETWEEN_ROLES}
        agreed = os.path.commonprefix([letters for _, letters in repairs.values()])
        yield from passed_on(agreed)
        repairs = {last: (cost, letters[len(agreed) :]) for last, (cost, letters) in repairs.items()}
    yield from passed_on(min(repairs.values())[1])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for first in range(0, batch.num_rows, _BATCH):
            yield from batch.slice(first, _BATCH).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or row.get("audit") or "")
        if len(held) == _BATCH or size > 1 << 22:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def repair_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each edit, every conversation in order within one partition.

    ``turn``, ``given_role`` and ``fault`` are those of the turn as given (null if inserted),
    ``role`` and ``text`` those after the repair (null if deleted). The repaired conversations
    are the rows whose ``edit`` isn't D.
    """
    turns = with_faults(conversations, conv_id, turn, role, text)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    fields = [("turn", pa.int64()), ("given_role", pa.string()), ("fault", pa.string()), ("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string())]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *fields])
        rows = _rows(_with_first(first, batches))
        edits = ({"conv_id": c, **e} for c, turns in groupby(rows, lambda r: r["conv_id"]) for e in _repaired(turns))
        yield from _batches(edits, schema)

    return turns.mapInArrow(edit, f"conv_id {id_type}, turn bigint, given_role string, fault string, edit string, cost bigint, role string, text string")


def _with_first(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others


def _summary(edits: Iterator[dict]) -> dict:
    counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, SOUND), 0)
    first = last = before = None
    distinct = illegal = cost = 0
    audit, digest, divider = [], hashlib.sha256(), ""
    for e in edits:
        audit.append(e["edit"])
        cost += e["cost"]
        if e["edit"] != "I":
            counts[e["fault"]] += 1
            initial = e["given_role"][:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if e["turn"] is not None and e["turn"] != last:
                first, last, distinct = e["turn"] if first is None else first, e["turn"], distinct + 1
        if e["edit"] != "D":
            digest.update(f"{divider}{e['role']}:{e['text']}".encode())
            divider = "\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return {"gaps": gaps, "blank": counts[BLANK], "duplicate": counts[DUPLICATE], "truncated": counts[TRUNCATED], "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, its edits and a digest of the repaired text.

    ``edits`` is what ``repair_turns`` returns, not shuffled since. ``gaps`` counts missing turn
    numbers and ``illegal`` neighbours whose roles don't follow one another, both before the
    repair. ``repaired_sha256`` is over the lines ``role:text`` of the repaired turns.
    """
    id_type = edits.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        rows = _rows(_with_first(first, batches))
        yield from _batches(({"conv_id": c, **_summary(edits)} for c, edits in groupby(rows, lambda r: r["conv_id"])), schema)

    return edits.mapInArrow(summarize, f"conv_id {id_type}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string")
