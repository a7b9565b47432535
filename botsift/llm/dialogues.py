"""Repair of conversations whose turns don't alternate: the cheapest edits that give system, user, assistant, user, ...

The cheapest edits are a shortest path through four states, who spoke last, so Viterbi's recursion finds them from the last
turn back to the first. A conversation of any length is cut into chunks that are searched side by side. Each starts from a
guess at the costs of what follows it. Passes go on until the costs that a chunk started from and those that its successor
found differ by a constant at most, which doesn't change a path. A turn that is kept tells the state whatever the guess was,
so two or three passes do. Edits are then traced forward along the stitched costs, chunks starting from a guess again.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.batches import limit_batches
from botsift.llm.storage import store

CHUNK = 1 << 16  # turns
INSERT_COST, REROLE_COST, DELETE_COST = 3, 3, 4
TRUNCATED_COST = 3  # of a turn that breaks off and stays

NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # states: who spoke last
NEXT = (USER, USER, ASSISTANT, USER)  # who has to speak then, unless a system turn opens the conversation
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(NOTHING, SYSTEM): SYSTEM, **{(state, NEXT[state]): NEXT[state] for state in range(4)}}
MISSING = ("", "II", "I", "")  # edits that complete a conversation which ends in a state

# A turn is a byte: its role as a state (NOTHING for any other role) and one fault at most.
BLANK, DUPLICATE, TRUNCATED = 4, 8, 16
SPACE = " \t\n\x0b\f\r"


@functools.cache
def costs_before(after: tuple[int, ...], turn: int) -> tuple[int, ...]:
    """The cheapest cost from each state on, this turn included, where `after` tells the costs behind it."""
    if turn & (BLANK | DUPLICATE):
        return tuple(cost + DELETE_COST for cost in after)
    stays = TRUNCATED_COST if turn & TRUNCATED else 0
    own = [min([DELETE_COST + after[state], REROLE_COST + stays + after[NEXT[state]],
                *(stays + after[kept] for kept in [KEPT.get((state, turn & 3))] if kept)]) for state in range(4)]
    for state in (USER, ASSISTANT, NOTHING, SYSTEM):
        own[state] = min(own[state], INSERT_COST + own[NEXT[state]])
    return tuple(own)


def level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less their smallest: alike for costs that differ by a constant."""
    return tuple(cost - min(costs) for cost in costs)


@functools.cache
def edits_of(state: int, turn: int, after: tuple[int, ...]) -> tuple[str, int, int]:
    """The cheapest edits up to and including a turn, the first in the alphabet if several are; the state then, and their cost."""
    costs, letters, cost = costs_before(after, turn), "", 0
    stays = TRUNCATED_COST if turn & TRUNCATED else 0
    while True:
        kept = KEPT.get((state, turn & 3))
        if costs[state] == DELETE_COST + after[state]:
            return letters + "D", state, cost + DELETE_COST
        if costs[state] == INSERT_COST + costs[NEXT[state]]:
            letters, state, cost = letters + "I", NEXT[state], cost + INSERT_COST
        elif kept and costs[state] == stays + after[kept]:
            return letters + "K", kept, cost + stays
        else:
            return letters + "R", NEXT[state], cost + stays + REROLE_COST


def behind_each(turns: bytes, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs before the first turn and behind each one, up to a constant."""
    found = [after]
    for turn in reversed(turns):
        found.append(level(costs_before(found[-1], turn)))
    return found[::-1]


def search_costs(turns: bytes, costs_in: list[int], **_) -> dict:
    return {"costs_out": behind_each(turns, tuple(costs_in))[0]}


def trace_edits(turns: bytes, costs_in: list[int], state_in: list[int], **_) -> dict:
    (state,), cost, audit = state_in, 0, []
    for turn, after in zip(turns, behind_each(turns, tuple(costs_in))[1:]):
        letters, state, more = edits_of(state, turn, after)
        audit.append(letters)
        cost += more
    return {"state_out": [state], "audit": "".join(audit), "cost": cost}


def turns_of(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text; a null role or text counts as one space, and other columns are left out."""
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")))


def content() -> F.Column:
    """Tells a turn's role and text from others, and orders turns of the same number."""
    return F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))


def plan_repairs(conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Turns are taken by `turn`, nulls first; different ones of the same number come in a fixed order. Returns conv_id, gaps
    (numbers missing between the first and last turn), blank, duplicate and truncated (turns by their first fault),
    illegal (neighbours whose roles' initials aren't su, ua or au), cost, and audit: the initials of the edits Keep,
    Rerole, Delete and Insert in order, the first in the alphabet of equally cheap ones. Blank and duplicate turns must go.
    Rows with a null conv_id are one conversation. An empty table stays empty.
    """
    limit_batches(conversations.sparkSession)
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    role = F.when(F.length("role") > 0, F.position(F.substring("role", 1, 1), F.lit("sua"))).otherwise(NOTHING)
    fault = F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(0)
    # Copies are counted, so that no turn is too frequent for the join and the order that follow.
    copies = store(turns_of(conversations).select("conv_id", "turn", content().alias("content"), (role + fault).cast("int").alias("flags")).groupBy(
        "conv_id", "turn", "content", "flags").count(), "turns")
    when = F.struct(F.col("turn").isNotNull(), "turn")
    first = copies.groupBy(F.col("conv_id").alias("of"), F.col("content").alias("same")).agg(F.min(when).alias("first"))
    ordered = copies.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("same"))).select(
        "conv_id", "turn", "content", "flags", "count", (when == F.col("first")).alias("original"))
    ordered = ordered.repartitionByRange("conv_id", "turn", "content").sortWithinPartitions("conv_id", "turn", "content")
    kind = copies.schema["conv_id"].dataType.simpleString()
    chunks = store(ordered.select("conv_id", "flags", "count", "original").mapInArrow(
        _cut(chunk), f"conv_id {kind}, chunk long, turns binary, live boolean, ends string, faults array<long>"), "chunks")

    costs = tuple(INSERT_COST * len(edits) for edits in MISSING)
    chunks = _settle(chunks, search_costs, "costs", "costs_out array<long>", costs, backward=True)
    chunks = _settle(chunks, trace_edits, "state", "state_out array<long>, audit string, cost long", (NOTHING,), backward=False)
    parts = chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("chunk", "audit", "cost", "ends", "faults", F.when(F.col("live"), F.get("state_out", F.lit(0))).alias("state")))).alias("parts"))

    def total(number) -> F.Column:
        return F.aggregate("parts", F.lit(0).cast("long"), lambda so_far, part: so_far + number(part))

    between = F.zip_with("parts", F.slice("parts", 2, F.size("parts")), lambda a, b: F.concat(F.right(a["ends"], F.lit(1)), F.left(b["ends"], F.lit(1))))
    last = F.coalesce(F.try_element_at(F.filter(F.transform("parts", lambda part: part["state"]), lambda state: state.isNotNull()), F.lit(-1)), F.lit(NOTHING))
    missing = F.get(F.array(*map(F.lit, MISSING)), last)
    gaps = copies.select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return parts.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", *(total(lambda part, i=i: part["faults"][i]).alias(name) for i, name in enumerate(("blank", "duplicate", "truncated"))),
        (total(lambda part: part["faults"][3]) + F.size(F.filter(between, lambda pair: ~pair.isin("su", "ua", "au")))).alias("illegal"),
        (total(lambda part: part["cost"]) + INSERT_COST * F.length(missing)).alias("cost"),
        F.concat(F.array_join(F.transform("parts", lambda part: part["audit"]), ""), missing).alias("audit"))


def _cut(size: int):
    """Cut the ordered turns of each conversation into chunks, copies written out again."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, current, held = TaskContext.get().partitionId() << 40, None, bytearray()

        def chunks(kind: pa.DataType, least: int) -> Iterator[pa.RecordBatch]:
            nonlocal number, held
            while len(held) >= least:
                turns, held = bytes(held[:size]), held[size:]
                roles = "".join("-sua"[turn & 3] for turn in turns)
                faults = [sum(turn & fault > 0 for turn in turns) for fault in (BLANK, DUPLICATE, TRUNCATED)]
                faults.append(sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([current], kind), pa.array([number]), pa.array([turns]), pa.array([sum(faults[:2]) < len(turns)]),
                     pa.array([roles[0] + roles[-1]]), pa.array([faults])], ["conv_id", "chunk", "turns", "live", "ends", "faults"])
                number += 1

        for rows in batches:
            kind = rows.schema.field("conv_id").type
            for conv_id, flags, count, original in zip(*(column.to_pylist() for column in rows.columns)):
                if held and conv_id != current:
                    yield from chunks(kind, 1)
                current, again = conv_id, flags if flags & BLANK else flags & 3 | DUPLICATE
                held.append(flags if original else again)
                for done in range(1, count, size):
                    held += bytes([again]) * min(size, count - done)
                    yield from chunks(kind, size)
                yield from chunks(kind, size)
        if held:
            yield from chunks(kind, 1)
    return cut


def _settle(chunks: DataFrame, search, name: str, added: str, edge: tuple[int, ...], backward: bool) -> DataFrame:
    """Search all chunks, and again each one that started from something else than what its neighbour ended with.

    `search` takes a chunk's columns by name, among them `<name>_in`, and returns the `added` ones, among them `<name>_out`.
    `edge` is what a conversation's outermost chunk starts from, and the guess for all others. Chunks of which all turns
    must go pass on what they get, so they are left out of the comparison.
    """
    def run(some: DataFrame) -> DataFrame:
        def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                found = [search(**row) for row in rows.to_pylist()]
                new = [pa.array([row[column] for row in found], kind) for column, kind in arrow.items()]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, *arrow])

        kinds = {"string": pa.string(), "long": pa.int64(), "array<long>": pa.list_(pa.int64())}
        arrow = {column: kinds[kind] for column, kind in (pair.split() for pair in added.split(", "))}
        return some.mapInArrow(each, ", ".join([*(f"{field.name} {field.dataType.simpleString()}" for field in some.schema), added]))

    start = F.array(*(F.lit(value).cast("long") for value in edge))
    order = F.desc("chunk") if backward else F.asc("chunk")
    passed = Window.partitionBy("conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)  # one row per chunk
    given = chunks.withColumn(f"{name}_in", start)
    done = store(run(given), f"chunks-{name}")
    while True:
        came = F.coalesce(F.last(F.when(F.col("live"), F.col(f"{name}_out")), True).over(passed), start)
        wrong = store(done.select("conv_id", "chunk", "live", f"{name}_in", f"{name}_out").withColumn("came", came).where(
            F.col("live") & (F.col("came") != F.col(f"{name}_in"))).select("chunk", "came"), "unsettled")
        if wrong.isEmpty():
            return done
        again = run(done.join(wrong, "chunk").withColumn(f"{name}_in", F.col("came")).select(given.columns))
        done = store(done.join(wrong, "chunk", "left_anti").unionByName(again), f"chunks-{name}")


def repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 0), edit, role and text.

    `plans` is what `plan_repairs` returned for the same rows. Inserted turns have an empty text. Conversations of which
    nothing is left have no rows. A conversation's rows come in order and one behind another.
    """
    limit_batches(conversations.sparkSession)
    turns = turns_of(conversations).select("conv_id", F.lit(True).alias("spoken"), "turn", content().alias("content"), "role", "text")
    audits = plans.select("conv_id", F.lit(False).alias("spoken"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("content"),
                          F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = turns.union(audits).repartition("conv_id").sortWithinPartitions("conv_id", "spoken", "turn", "content")

    def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, state, position = None, "", 0, NOTHING, 0
        for batch in batches:
            out: list[tuple] = []

            def say(edit: str, role: str, text: str) -> None:
                nonlocal position
                out.append((conversation, position, edit, role, text))
                position += 1

            def insert() -> None:
                nonlocal at, state
                while audit[at:at + 1] == "I":
                    at, state = at + 1, NEXT[state]
                    say("I", SPEAKER[state], "")

            for conv_id, spoken, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "spoken", "role", "text"))):
                if not spoken:
                    conversation, audit, at, state, position = conv_id, text, 0, NOTHING, 0
                    insert()
                    continue
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = KEPT[state, "-sua".index(role[0])]
                    say(edit, role, text)
                elif edit == "R":
                    state = NEXT[state]
                    say(edit, SPEAKER[state], text)
                insert()
            columns = list(zip(*out)) or [()] * 5
            kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["conv_id", "position", "edit", "role", "text"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "spoken", "role", "text").mapInArrow(replay, f"conv_id {kind}, position long, edit string, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's lines `role:text`, for turns as `repaired` returns them, in its order."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, so_far, kind = None, None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([so_far.hexdigest()])], ["conv_id", "sha256"])
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, position, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if so_far:
                        yield row()
                    current, so_far = conv_id, hashlib.sha256()
                so_far.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if so_far:
            yield row()

    return turns.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
