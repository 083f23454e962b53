"""Repair of conversations so that user and assistant take turns.

A repaired conversation may open with a system turn; after that come pairs of a user and an
assistant turn.  Turns are kept, given another role, deleted or inserted at the least cost.

Equal consecutive turns, by role and fault, form a run.  A turn's costs between the states of
the wanted order are a small matrix in min-plus algebra, so a run of any length takes a few
products of cached binary powers.  Going back from the end gives the least cost still to come
at every run; going forth again unrolls the edits.

Turns are sorted by conversation and turn into ranges of equal size, so a conversation of any
length spreads over many tasks.  Where a range ends within a conversation, its task first
reports the costs of its part, and the parts are then chained.  That is at most two small rows
for each range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from profitlake.session import ensure_checkpoint_dir, scratch_path

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: States: nothing yet, after system, after user, after assistant.  A repair ends in an ACCEPTED one.
START, SYSTEM, USER, ASSISTANT = range(4)
ACCEPTED = (START, ASSISTANT)
#: The state that a user or assistant turn leads to from each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Faults of a turn; the first that applies counts.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
_BLOCK = 1 << 10
_SPACE = " \t\n\v\f\r"

Symbol = tuple[str, int]
Vector = tuple[float, ...]


def _edits(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) that use up one turn, in ASCII order of their initials."""
    initial, fault = symbol
    yield "D", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    cut_off = CUT_OFF * (fault == TRUNCATED)
    fits = {"u": USER, "a": ASSISTANT}.get(initial)
    if fits == NEXT[state]:
        yield "K", cut_off, fits
    elif initial == "s" and state == START:
        yield "K", cut_off, SYSTEM
    yield "R", RELABEL + cut_off, NEXT[state]


def _inserted(after: Vector) -> Vector:
    """Least cost from each state if any number of turns may be inserted first."""
    for _ in range(3):
        after = tuple(min(after[s], INSERT + after[NEXT[s]]) for s in range(4))
    return after


def _product(left: tuple[Vector, ...], right: tuple[Vector, ...]) -> tuple[Vector, ...]:
    return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*right))
                 for row in left)


@lru_cache(maxsize=1 << 12)
def power(symbol: Symbol, n: int) -> tuple[Vector, ...]:
    """Costs of 2**n equal turns from each state to each state."""
    if n:
        return _product(power(symbol, n - 1), power(symbol, n - 1))
    columns = []
    for end in range(4):
        used = tuple(min((cost for _, cost, to in _edits(symbol, s) if to == end), default=inf)
                     for s in range(4))
        columns.append(_inserted(used))
    return tuple(zip(*columns))


def before(symbol: Symbol, times: int, after: Vector) -> Vector:
    """Least cost from each state before ``times`` equal turns, given that after them."""
    for n in range(times.bit_length()):
        if times >> n & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in power(symbol, n))
    return after


Runs = tuple[tuple[Symbol, int], ...]


@lru_cache(maxsize=1 << 12)
def _earlier(symbol: Symbol, after: Vector) -> Vector:
    """``before`` one turn, as the excess over the cheapest state."""
    costs = before(symbol, 1, after)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=1 << 12)
def _step(symbol: Symbol, state: int, after: Vector) -> tuple[str, int]:
    """Edits of one turn, inserted ones first where they are cheapest, and the next state."""
    costs, done = before(symbol, 1, after), ""
    while not done or done[-1] == "I":
        found = {edit: (cost, to) for edit, cost, to in _edits(symbol, state)
                 if cost + after[to] == costs[state]}
        if INSERT + costs[NEXT[state]] == costs[state]:
            found["I"] = INSERT, NEXT[state]
        edit = min(found)
        done, state = done + edit, found[edit][1]
    return done, state


def unroll(runs: Runs, state: int, after: Vector) -> tuple[list[str], int]:
    """The cheapest edits of each turn from ``state``, ASCII-least among equals, and the last state.

    ``after`` is the least cost still to come from each state, inserted turns included.
    """
    costs = [after]
    for symbol, times in reversed(runs):
        costs.append(before(symbol, times, costs[-1]))
    edits = []
    for (symbol, times), later in zip(runs, reversed(costs[:-1])):
        while times:
            block = (times - 1) % _BLOCK + 1
            times -= block
            steps = [before(symbol, times, later)]
            steps[0] = tuple(cost - min(steps[0]) for cost in steps[0])
            for _ in range(block - 1):
                steps.append(_earlier(symbol, steps[-1]))
            for to_come in reversed(steps):
                edit, state = _step(symbol, state, to_come)
                edits.append(edit)
    return edits, state


#: Cost still to come at the end of a conversation.
END = _inserted(tuple(0 if s in ACCEPTED else inf for s in range(4)))


def _exits(runs: Runs) -> list[list[float]]:
    """For each state before the runs and after them: the least cost, and the rank of its edits.

    Edits to different states differ in a turn, so their ASCII order holds whatever follows.
    """
    found = []
    for start in range(4):
        costs, edits = [], []
        for end in range(4):
            after = tuple(0 if s == end else inf for s in range(4))
            costs.append(reduce(lambda v, run: before(*run, v), reversed(runs), after)[start])
            edits.append("".join(unroll(runs, start, after)[0]) if costs[-1] < inf else "~")
        found.append(costs + [sorted(edits).index(e) for e in edits])
    return found


_KEY = ["conv_id", "turn", "role", "digest"]
_BECOMES = pa.list_(pa.struct({"role": pa.string(), "own": pa.bool_()}))
_CHANGES = pa.list_(pa.struct({"turn": pa.int64(), "role": pa.string(), "digest": pa.binary(),
                               "becomes": _BECOMES}))
_NUMBERS = ["blank", "duplicate", "truncated", "illegal", "cost"]
_PART = pa.schema({"conv_id": pa.int64(), "part": pa.int32(), **dict.fromkeys(_NUMBERS, pa.int64()),
                   "first_turn": pa.int64(), "last_turn": pa.int64(), "n_turns": pa.int64(),
                   "audit": pa.string(), "changes": _CHANGES})
_EDGE = pa.schema({"part": pa.int32(), "n": pa.int32(), "conv_id": pa.int64(),
                   "costs": pa.list_(pa.float64()), "initial": pa.string(), "turn": pa.int64()})
_REPAIRED = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(),
                       "text": pa.string()})
_DIGEST = pa.schema({"conv_id": pa.int64(), "repaired_sha256": pa.string()})

Turn = tuple[int | None, str, bytes, int, int]
#: What a part needs of the others: the state before it, the costs to come after it, and the
#: initial and turn of the last row before.
Link = tuple[int, Vector, str | None, int | None]
WHOLE: Link = (START, END, None, None)


def _map(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema) -> DataFrame:
    """Apply ``rows`` to the rows of each partition, in order and a batch at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = iter(rows(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))))
        while chunk := list(islice(found, 1 << 12)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def _prepared(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))


def _faulty(turns: DataFrame) -> DataFrame:
    """Distinct turns with first fault, copies and part, sorted into ranges of equal size."""
    spark = turns.sparkSession
    tail = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(tail == "", BLANK).when(tail.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    folder = scratch_path(spark, "turns")
    (turns.groupBy(*_KEY, fault.alias("fault")).agg(F.count(F.lit(1)).alias("copies"))
     .write.parquet(folder))
    distinct = spark.read.parquet(folder)
    # Only what is said in several turns of a conversation is joined.
    again = (distinct.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"),
                              F.col("digest").alias("d"))
             .agg(F.min("turn").alias("least"), F.count_if(F.col("turn").isNull()).alias("unplaced"),
                  F.count(F.lit(1)).alias("n")).where("n > 1"))
    same = (F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r"))
            & (F.col("digest") == F.col("d")))
    earlier = (F.col("turn") > F.col("least")) | (F.col("turn").isNotNull() & (F.col("unplaced") > 0))
    return (distinct.join(again, same, "left")
            .withColumn("fault", F.when((F.col("fault") != BLANK) & earlier, DUPLICATE)
                        .otherwise(F.col("fault")))
            .select(*_KEY, "fault", "copies").repartitionByRange(*_KEY).sortWithinPartitions(*_KEY)
            .withColumn("part", F.spark_partition_id()).checkpoint())


def _by_conversation(rows: Iterator[tuple]) -> Iterator[tuple[int, int | None, list[Turn]]]:
    """(part, conv_id, turns) for each conversation of one task's sorted turns."""
    for (conv_id, part), group in groupby(rows, key=lambda row: (row[0], row[6])):
        yield part, conv_id, [row[1:6] for row in group]


def _runs(turns: list[Turn]) -> Runs:
    symbols = ((symbol, times) for _, role, _, fault, copies in turns
               for symbol, times in (((role[:1], fault), 1),
                                     ((role[:1], fault if fault == BLANK else DUPLICATE), copies - 1))
               if times)
    return tuple((symbol, sum(times for _, times in group))
                 for symbol, group in groupby(symbols, key=lambda x: x[0]))


def _exits(runs: Runs) -> Iterator[float]:
    """For each state before the runs: the least cost to each state after them, and the rank of its edits.

    Edits that end in different states differ in some turn, so their ASCII order holds whatever follows.
    """
    for start in range(4):
        costs, edits = [], []
        for end in range(4):
            after = tuple(0 if s == end else inf for s in range(4))
            costs.append(reduce(lambda v, run: before(*run, v), reversed(runs), after)[start])
            edits.append("".join(unroll(runs, start, after)[0]) if costs[-1] < inf else "~")
        yield from costs
        yield from (sorted(edits).index(e) for e in edits)


def _edges(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The first and the last conversation of a task, which other tasks may continue."""
    first = last = None
    for last in _by_conversation(rows):
        first = first or last
    for n, (part, conv_id, turns) in enumerate([] if not first else [first] if first is last else [first, last]):
        yield part, n, conv_id, list(_exits(_runs(turns))), turns[-1][1][:1], turns[-1][0]


def _chained(edges: DataFrame) -> dict[tuple[int, int | None], Link]:
    """What the parts of divided conversations need of each other; at most two for each task."""
    links: dict[tuple[int, int | None], Link] = {}
    rows = sorted(edges.collect(), key=lambda row: (row.part, row.n))
    for conv_id, group in groupby(rows, key=lambda row: row.conv_id):
        parts = list(group)
        after = [END]
        for part in reversed(parts[1:]):
            after.append(tuple(min(part.costs[8 * s + e] + after[-1][e] for e in range(4)) for s in range(4)))
        state, initial, turn = START, None, None
        for part, later in zip(parts, reversed(after)):
            costs, ranks = part.costs[8 * state:8 * state + 4], part.costs[8 * state + 4:8 * state + 8]
            to = min(range(4), key=lambda e: (costs[e] + later[e], ranks[e]))
            target = END if part is parts[-1] else tuple(0 if s == to else inf for s in range(4))
            links[part.part, conv_id] = state, target, initial, turn
            state, initial, turn = to, part.initial, part.turn
    return {key: link for key, link in links.items() if link != WHOLE}


def _repair(part: int, conv_id: int | None, turns: list[Turn], link: Link) -> tuple:
    """The ``_PART`` row of a conversation, or of one part of it."""
    state, after, initial, turn = link
    runs = _runs(turns)
    faults, illegal = [0] * 4, 0
    for (_, fault), times in runs:
        faults[fault] += times
    for _, role, _, _, copies in turns:
        illegal += copies - 1 + (initial is not None and initial + role[:1] not in ("su", "ua", "au"))
        initial = role[:1]
    edits, last = unroll(runs, state, after)
    closing = "I" * int(END[last] // INSERT) if after == END else ""
    audit = "".join(edits) + closing
    cost = RELABEL * audit.count("R") + DELETE * audit.count("D") + INSERT * audit.count("I")
    at, changes = 0, []
    for number, (when, role, digest, fault, copies) in enumerate(turns):
        cost += CUT_OFF * (fault == TRUNCATED and "D" not in edits[at])
        # Copies after the first are deleted, maybe with inserted turns between.
        own = "".join(edits[at:at + copies]) + closing * (number == len(turns) - 1)
        becomes = []
        for edit in own.replace("D", ""):
            state = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[state]
            becomes.append({"role": role if edit == "K" else ROLES[state], "own": edit != "I"})
        if becomes != [{"role": role, "own": True}]:
            changes.append({"turn": when, "role": role, "digest": digest, "becomes": becomes})
        at += copies
    placed = [t[0] for t in turns if t[0] is not None]
    return (conv_id, part, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost,
            min(placed, default=None), max(placed, default=None), len(set(placed) - {turn}), audit, changes)


def _parts(turns: DataFrame) -> DataFrame:
    """One ``_PART`` row for each conversation, or for each part of a divided one."""
    ensure_checkpoint_dir(turns.sparkSession)
    faulty = _faulty(turns)
    links = _chained(_map(faulty, _edges, _EDGE))

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, conv_id, group in _by_conversation(rows):
            yield _repair(part, conv_id, group, links.get((part, conv_id), WHOLE))

    folder = scratch_path(turns.sparkSession, "repairs")
    _map(faulty, repair, _PART).write.parquet(folder)
    return turns.sparkSession.read.parquet(folder)


def _applied(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Turns of one task after their changes; a change comes before the turn it is for."""
    for conv_id, conversation in groupby(rows, key=lambda row: row[0]):
        place = 0
        for (_, role, _), group in groupby(conversation, key=lambda row: row[1:4]):
            _, _, _, _, becomes, text = next(group)
            if becomes is None:
                becomes = [{"role": role, "own": True}]
            else:
                text = next(group)[5]
            for turn in becomes:
                yield conv_id, place, turn["role"], text if turn["own"] else ""
                place += 1


def _with_changes(turns: DataFrame, parts: DataFrame) -> DataFrame:
    changes = (parts.select("conv_id", F.inline("changes"))
               .withColumn("text", F.lit(None).cast("string")))
    own = turns.withColumn("becomes", F.lit(None).cast(changes.schema["becomes"].dataType))
    columns = [*_KEY, "becomes", "text"]
    return _map(own.select(columns).unionByName(changes.select(columns)).repartition("conv_id")
                .sortWithinPartitions(*_KEY, F.col("becomes").isNull()), _applied, _REPAIRED)


def repaired(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair: conv_id, place (from 0), role and text.

    Rows of a conversation lie in one partition, in order.
    """
    turns = _prepared(turns)
    return _with_changes(turns, _parts(turns))


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, place, role, text in group:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    Rows of a conversation are taken by turn, those without one first, and equal turns by role
    and a hash of the text.  Columns: conv_id; gaps, the numbers missing between its turns;
    blank, duplicate and truncated, its turns by first fault; illegal, neighbours whose roles may
    not follow each other; cost and audit, the edits by initial (Delete, Insert, Keep, Rerole); and
    repaired_sha256, of the repaired ``role:text`` lines.

    NULL roles and texts are empty, and all rows without a conv_id are one conversation.
    ``conversations`` may name, by conv_id, further ones of which no turn is left.
    """
    turns = _prepared(turns)
    parts = _parts(turns)
    digests = _map(_with_changes(turns, parts), _digests, _DIGEST)
    rows = parts.drop("changes").unionByName(digests, allowMissingColumns=True)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    audits = F.array_sort(F.collect_list(F.when(F.col("part").isNotNull(), F.struct("part", "audit"))))
    gaps = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("n_turns")
    return rows.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in _NUMBERS),
        F.array_join(F.transform(audits, lambda part: part.audit), "").alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
