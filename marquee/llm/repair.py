"""Repairing conversations with the least edits.

A sound conversation is empty or alternates between user and assistant, from a user's turn
to an assistant's, with at most one system turn before. For each number of turns there is thus
one sequence of roles, so a conversation is repaired by aligning it to that sequence for every
length that can be the cheapest, by edit distance. An alignment is at most as dear as the
best so far. That bounds how far it can stray from the diagonal, so only a band of the
table is filled. The alignments of equal cost are traced back and the first in the alphabet is
taken.

Long conversations are cut into blocks of ``BLOCK_TURNS`` turns. A block is aligned for each
role that may stand before it and each that it may end with, and a conversation takes the
cheapest chain of its blocks. This gives the same result as one large table: of two
alignments of a block with equal ends and cost, the first in the alphabet stays the first
whatever follows. So a conversation of any length is shared among tasks, and only
roles and faults are aligned, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import rank_within
from marquee.sources.snapshots import materialize

BLOCK_TURNS = 64

#: What each edit costs; keeping a turn is free.
DELETE, INSERT, REROLE = 3, 2, 2
#: What a turn that breaks off costs, unless it is deleted.
UNFINISHED = 1

#: What stands before the first turn.
START = "^"
ENDS = (START, "s", "u", "a")
#: The turn that follows each of them.
_NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
_SOUND = ("su", "ua", "au")

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = (*FAULTS, "illegal")


def target(before: str, last: str, length: int) -> str | None:
    """The roles of ``length`` sound turns after ``before`` that end with ``last``, if any."""
    if not length:
        return "" if before == last else None
    if last in (START, "s"):
        return "s" if (before, last, length) == (START, "s", 1) else None
    roles = (("ua" if last == "a" else "au") * length)[-length:]
    if roles[0] == _NEXT[before]:
        return roles
    return "s" + roles[1:] if before == START and length > 1 else None


def _least(surplus: int) -> int:
    """The least cost of ending with ``surplus`` more turns than before."""
    return INSERT * surplus if surplus > 0 else -DELETE * surplus


def align(turns: list[tuple[str, str | None]], roles: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that give ``turns`` (role, fault) these ``roles``: cost and audit.

    None if they cost more than ``limit``. The audit has one letter for each edit: D(elete),
    I(nsert), K(eep) or R(erole); of equally cheap ones, the first in the alphabet is taken.
    """
    n, m = len(turns), len(roles)
    if _least(m - n) > limit:
        return None
    # Turns gained so far, within which the edits before and after can stay under the limit.
    low = high = 0
    while _least(low - 1) + _least(m - n - low + 1) <= limit:
        low -= 1
    while _least(high + 1) + _least(m - n - high - 1) <= limit:
        high += 1
    far = limit + 1

    def replaced(i: int, j: int) -> tuple[int, str]:
        role, fault = turns[i]
        if fault in ("blank", "duplicate") or role != roles[j] == "s":
            return far, "K"
        return (UNFINISHED if fault else 0) + (0 if role == roles[j] else REROLE), "K" if role == roles[j] else "R"

    # No edit makes a system turn.
    inserted = [far if role == "s" else INSERT for role in roles] + [far]
    # cost[i][j]: the rest of the edits, after i turns and j roles
    cost = [dict.fromkeys(range(max(0, i + low), min(m, i + high) + 1), far) for i in range(n + 1)]
    cost.append({})
    for i in range(n, -1, -1):
        for j in reversed(cost[i]):
            if (i, j) == (n, m):
                cost[i][j] = 0
                continue
            least = min(cost[i + 1].get(j, far) + DELETE, cost[i].get(j + 1, far) + inserted[j])
            if i < n and j < m:
                least = min(least, cost[i + 1].get(j + 1, far) + replaced(i, j)[0])
            cost[i][j] = min(least, far)
    total = cost[0].get(0, far)
    if total > limit:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):
        here = cost[i][j]
        if cost[i + 1].get(j, far) + DELETE == here:
            audit.append("D")
            i += 1
        elif cost[i].get(j + 1, far) + inserted[j] == here:
            audit.append("I")
            j += 1
        else:
            audit.append(replaced(i, j)[1])
            i, j = i + 1, j + 1
    return total, "".join(audit)


def repair_block(turns: list[tuple[str, str | None]], before: str, last: str) -> tuple[int, str] | None:
    """The cheapest edits of a block that follows ``before`` and is to end with ``last``.

    Looks for cheap ones first and doubles the limit until there are any.
    """
    most = DELETE * len(turns) + 2 * INSERT  # deletes all turns and inserts the fewest
    limit = len(turns) // 2 + 2 * INSERT
    while True:
        best, allowed = None, min(limit, most)
        for length in sorted(range(len(turns) + allowed // INSERT + 1), key=lambda m: _least(m - len(turns))):
            if _least(length - len(turns)) > allowed:
                break
            roles = target(before, last, length)
            found = None if roles is None else align(turns, roles, allowed)
            if found and (best is None or found < best):
                best, allowed = found, found[0]
        if best or limit >= most:
            return best
        limit *= 2


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


_ALIGNED = ("conv_id bigint, block bigint, first string, last string, blank bigint, duplicate bigint, "
            "truncated bigint, illegal bigint, ways array<struct<before: string, last: string, cost: bigint, "
            "audit: string>>")
_WAY = pa.struct([("before", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])


def _align_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of the turns (conv_id, block, position, role, fault)."""
    schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                        *((name, pa.int64()) for name in COUNTS), ("ways", pa.list_(_WAY))])
    rows, known = [], {}
    for (conv_id, block), group in groupby(_block_rows(batches), key=lambda row: row[:2]):
        turns = [row[3:] for row in group]
        alike = (tuple(turns), not block)
        if alike not in known:  # short conversations often have the same roles and faults
            if len(known) >= 10_000:
                known.clear()
            known[alike] = [{"before": before, "last": last, "cost": found[0], "audit": found[1]}
                            for before in (ENDS if block else ENDS[:1]) for last in ENDS
                            if (found := repair_block(turns, before, last))]
        roles = [role for role, _ in turns]
        rows.append({"conv_id": conv_id, "block": block, "first": roles[0], "last": roles[-1],
                     **{name: sum(fault == name for _, fault in turns) for name in FAULTS},
                     "illegal": sum(a + b not in _SOUND for a, b in zip(roles, roles[1:])), "ways": known[alike]})
        if len(rows) >= 10_000:
            yield from pa.Table.from_pylist(rows, schema).to_batches()
            rows = []
    yield from pa.Table.from_pylist(rows, schema).to_batches()


def _chain_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from the rows of its blocks, in order."""
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS),
                        ("cost", pa.int64()), ("audit", pa.string())])
    rows = []
    for conv_id, blocks in groupby(_block_rows(batches), key=lambda row: row[0]):
        best, counts, before = {START: (0, "")}, [0] * len(COUNTS), None
        for _, _, first, last, *found, ways in blocks:
            counts = [a + b for a, b in zip(counts, found)]
            counts[-1] += before is not None and before + first not in _SOUND
            before, reached = last, {}
            for way in ways:
                if way["before"] in best:
                    cost, audit = best[way["before"]]
                    now = cost + way["cost"], audit + way["audit"]
                    reached[way["last"]] = min(now, reached.get(way["last"], now))
            best = reached
        cost, audit = min(best[end] for end in (START, "a") if end in best)
        rows.append({"conv_id": conv_id, **dict(zip(COUNTS, counts)), "cost": cost, "audit": audit})
        if len(rows) >= 10_000:
            yield from pa.Table.from_pylist(rows, schema).to_batches()
            rows = []
    yield from pa.Table.from_pylist(rows, schema).to_batches()


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn that an audit leaves: its place, its position before and its role."""
    for batch in batches:
        rows = []
        for conv_id, audit in zip(batch.column("conv_id").to_pylist(), batch.column("audit").to_pylist()):
            left = len(audit) - audit.count("D")
            roles, position, place = target(START, "a" if left else START, left), 0, 0
            for edit in audit:
                position += edit != "I"
                if edit != "D":
                    rows.append((conv_id, place, position if edit != "I" else None,
                                 None if edit == "K" else {"u": "user", "a": "assistant"}[roles[place]]))
                    place += 1
        columns = list(zip(*rows)) or [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                              ["conv_id", "place", "position", "new_role"])


def _ends_sentence(text: Column) -> Column:
    return text.rlike(r"[.!?][\x20\x09-\x0D]*\z")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn`` (nulls first), then by role and text. The first fault of a turn
    counts: it is blank (no character but white space), duplicate (an earlier turn has its role
    and text) or truncated (the last character is not one of ``.!?``). Blank and duplicate
    turns are deleted. Others are kept, deleted or given another role, and turns without text
    may be inserted, so that the roles are sound at the least cost.

    Returns two stored tables: per conversation conv_id, the number of turns with each fault,
    illegal (neighbours whose roles may not follow each other), cost and audit (one letter for
    each edit in order); and the repaired turns (conv_id, place from 0, role, text). A null
    role or text counts as empty, roles are told apart by their first letter, and turns
    without a conv_id are one conversation. Other columns are ignored.
    """
    known = turns.select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    numbered = materialize(rank_within(known, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")],
                                       ["conv_id"]).drop("turn"))
    first = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position")) \
        .select(F.col("conv_id").alias("of"), F.col("position").alias("at"))
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("at").isNull(), "duplicate") \
        .when(~_ends_sentence(F.col("text")), "truncated")
    coded = numbered.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("position") == F.col("at")), "left") \
        .select("conv_id", F.floor((F.col("position") - 1) / BLOCK_TURNS).alias("block"), "position",
                F.substring("role", 1, 1).alias("role"), fault.alias("fault"))
    blocks = coded.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "position") \
        .mapInArrow(_align_blocks, _ALIGNED)
    report = materialize(blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _chain_blocks, "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                       "cost bigint, audit string"))
    edits = report.select("conv_id", "audit").mapInArrow(
        _edits, "conv_id bigint, place bigint, position bigint, new_role string")
    old = numbered.select(F.col("conv_id").alias("of"), F.col("position").alias("at"), "role", "text")
    repaired = edits.join(old, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("position") == F.col("at")), "left") \
        .select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, materialize(repaired)
