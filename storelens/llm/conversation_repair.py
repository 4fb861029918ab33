"""Repair of damaged conversations with the fewest and cheapest edits.

A repaired conversation has an optional system turn and then user and assistant
turns by turns. Blank and repeated rows are deleted; others are kept, deleted or
given another role; missing turns are inserted. Which edits are cheapest is a
shortest path through the roles that a conversation may be in.

All turns are sorted over all tasks, so one conversation can span many of them.
Each task works out, from its last turn to its first, what the rest of the
conversation costs from every role. Where a conversation goes on in the next
task, it starts from a guess of the costs there. Later passes repeat tasks whose
guess was wrong by more than a constant, which soon stops, because costs from
different roles converge after a few turns. With the costs behind every turn
known, edits are then chosen from the first turn on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from storelens.operators.joins import join_split_hot_keys
from storelens.session import ensure_checkpoint_dir

SPACE = " \t\n\x0b\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# States: nothing yet, then after a system, user or assistant turn. A conversation may end in the first and last.
MOVES = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
LAST = (0, 3)
IN_ORDER = ("su", "ua", "au")
NEVER = 1 << 40
RECORD_BITS = 33  # steps of one task

Vector = tuple[int, ...]  # cost of all that follows, from each state


class Costs(NamedTuple):
    """Cost of each edit; keeping a turn is free. ``truncated`` is added for a truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Row(NamedTuple):
    """Equal rows of one turn."""

    initial: str        # of the role
    fault: str | None   # blank, duplicate or truncated
    copies: int
    turn: int | None
    said: str           # stands for conversation, role and text


def with_inserts(costs: Vector, insert: int) -> Vector:
    """The least cost from each state if turns may be inserted first."""
    best = list(costs)
    for _ in MOVES:
        for state, moves in enumerate(MOVES):
            for role, there in moves.items():
                if role != "s":
                    best[state] = min(best[state], insert + best[there])
    return tuple(best)


def choices(initial: str, fault: str | None, state: int, costs: Costs) -> list[tuple[str, int, str, int]]:
    """What may be done with a row in a state: (edit, its cost, role initial, next state)."""
    found = [("D", costs.delete, "", state)]
    if fault not in ("blank", "duplicate"):
        extra = costs.truncated if fault == "truncated" else 0
        if initial in MOVES[state]:
            found.append(("K", extra, initial, MOVES[state][initial]))
        found += [("R", costs.rerole + extra, role, there) for role, there in MOVES[state].items() if role != "s"]
    return found


@lru_cache(maxsize=None)
def costs_before(after: Vector, initial: str, fault: str | None, costs: Costs) -> Vector:
    """Costs from each state before a row, given those after it."""
    least = [min(cost + after[there] for _, cost, _, there in choices(initial, fault, state, costs))
             for state in range(len(MOVES))]
    return with_inserts(tuple(least), costs.insert)


def level(vector: Vector) -> Vector:
    """The vector less its least cost: vectors that differ by a constant only become equal."""
    return tuple(cost - min(vector) for cost in vector)


@lru_cache(maxsize=None)
def costs_at_end(costs: Costs) -> Vector:
    """Costs from each state when no row is left."""
    return with_inserts(tuple(0 if state in LAST else NEVER for state in range(len(MOVES))), costs.insert)


@lru_cache(maxsize=None)
def edits_at(after: Vector, initial: str | None, fault: str | None, state: int,
             costs: Costs) -> tuple[tuple[tuple[str, int, str], ...], int]:
    """The first edits in alphabetical order among the cheapest: insertions, then what is done with the row.

    Returns (edit, cost, role initial) of each and the next state. Without a row (``initial`` None), insertions
    end the conversation.
    """
    here = costs_at_end(costs) if initial is None else costs_before(after, initial, fault, costs)
    edits: list[tuple[str, int, str]] = []
    while initial is not None or state not in LAST:
        options = [(edit, cost, role, there, cost + after[there])
                   for edit, cost, role, there in (choices(initial, fault, state, costs) if initial is not None else ())]
        options += [("I", costs.insert, role, there, costs.insert + here[there])
                    for role, there in MOVES[state].items() if role != "s"]
        edit, cost, role, there, _ = min(o for o in options if o[4] == here[state])
        edits.append((edit, cost, role))
        state = there
        if edit != "I":
            break
    return tuple(edits), state


def single_rows(rows: list[Row]) -> Iterator[tuple[str, str | None, Row]]:
    """Role initial and fault of every row, copies one by one."""
    for row in rows:
        yield row.initial, row.fault, row
        for _ in range(row.copies - 1):
            yield row.initial, "blank" if row.fault == "blank" else "duplicate", row


def costs_behind(rows: list[Row], end: Vector, costs: Costs) -> list[Vector]:
    """Costs before the first row and after each one, each less its least."""
    vectors = [end]
    for initial, fault, _ in reversed(list(single_rows(rows))):
        vectors.append(level(costs_before(vectors[-1], initial, fault, costs)))
    return vectors[::-1]


def state_after(rows: list[Row], vectors: list[Vector], state: int, costs: Costs) -> int:
    """Where the chosen edits lead from ``state``."""
    for (initial, fault, _), after in zip(single_rows(rows), vectors[1:], strict=True):
        state = edits_at(after, initial, fault, state, costs)[1]
    return state


def conversations_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[Row]]]:
    """Each conversation of a task, or the part of it that the task has, with its rows in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conv, own in groupby(rows, key=lambda row: row[1]):
        yield conv, [Row(*row[2:]) for row in own]


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as an Arrow batch."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def ordered_turns(turns: DataFrame, chunks: int | None) -> DataFrame:
    """``conv``, ``initial``, ``fault``, ``copies``, ``turn`` and ``said`` of all turns, sorted over all partitions."""
    text = F.rtrim("text", F.lit(SPACE))
    broken = F.when(text == "", "blank").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
    at = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    rows = turns.select("conv", F.left("role", F.lit(1)).alias("initial"), broken.alias("broken"), at.alias("at"),
                        F.left("role", F.lit(16)).alias("role"), F.left("text", F.lit(16)).alias("start"), "said")
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).checkpoint()
    first = rows.groupBy("said").agg(F.min("at").alias("first"), F.count("*").alias("turns")).where("turns > 1")
    marked = join_split_hot_keys(rows, first, "said", "turns", "left")
    fault = F.when(F.col("broken") == "blank", "blank").when(F.col("at") > F.col("first"), "duplicate").otherwise(
        F.col("broken"))
    order = ["conv", "at", "role", "start", "said"]
    spread = marked.repartitionByRange(chunks, *order) if chunks else marked.repartitionByRange(*order)
    return spread.sortWithinPartitions(*order).select(
        "conv", "initial", fault.alias("fault"), "copies", F.col("at.turn").alias("turn"), "said").checkpoint()


def repair_conversations(turns: DataFrame, costs: Costs = Costs(), conv: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", chunks: int | None = None) -> DataFrame:
    """The cheapest edits that put every conversation in order, a row for each edit.

    Returns ``conv``, ``step`` (rises along a conversation), ``edit``, ``turn``,
    ``role``, ``text``, ``cost``, ``fault``, ``gap`` and ``illegal``. An edit is K
    (kept), R (given the other role), D (deleted: role and text are null) or I (an
    inserted empty turn). Among the cheapest ways the first in alphabetical order
    is taken. ``fault`` is what was wrong with a row: blank, duplicate (role and
    text appeared before) or truncated (the text doesn't end a sentence). ``gap``
    counts the turn numbers missing before a row, and ``illegal`` tells that its
    role may not follow the one before.

    Rows are taken by ``turn``, a null first, then by role and text. Null roles
    and texts count as empty. Rows without a ``conv`` form one conversation. Role
    initials other than s, u and a never stay. Other columns are ignored.
    ``chunks`` sets how many tasks share the turns; Spark decides if it is None.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError("costs can't be negative, and an insertion must cost something")
    empty = F.lit("")
    named = turns.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
                         F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))
    named = named.withColumn("said", F.md5(F.concat_ws("\0", F.col("conv").cast("string"), "role", "text")))
    ordered = ordered_turns(named, chunks).select(F.spark_partition_id().alias("part"), "*")
    kind = named.schema["conv"].dataType.simpleString()
    passed_on = StructType.fromDDL(
        f"part int, first {kind}, final {kind}, one boolean, start array<long>, exits array<long>, turn long, initial string")
    edit_rows = StructType.fromDDL(f"conv {kind}, step long, edit string, turn long, role string, said string, "
                                       "cost long, fault string, gap long, illegal boolean")
    passed_schema, edit_schema = to_arrow_schema(passed_on), to_arrow_schema(edit_rows)
    last = level(costs_at_end(costs))

    def edges(ends: dict[int, Vector] | None) -> DataFrame:
        """What each task's first and last conversations pass on to its neighbours; only tasks in ``ends``, if given."""

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch = next((b for b in batches if b.num_rows), None)
            if batch is None:
                return
            part = batch.column(0)[0].as_py()
            first = final = None
            for own in conversations_in(chain([batch], batches)):
                first, final = first or own, own
            behind = costs_behind(final[1], (ends or {}).get(part, last), costs)
            start = behind[0] if first is final else costs_behind(first[1], last, costs)[0]
            exits = [state_after(final[1], behind, state, costs) for state in range(len(MOVES))]
            yield batch_of([(part, first[0], final[0], first is final, list(start), exits, final[1][-1].turn,
                             final[1][-1].initial)], passed_schema)

        chosen = ordered if ends is None else ordered.where(F.col("part").isin(*ends))
        return chosen.mapInArrow(found, passed_on)

    # One row for each task comes to the driver. Passes end when all costs agree but for constants.
    known, ends, wrong = {}, {}, None
    while wrong is None or wrong:
        known |= {row["part"]: row for row in edges(wrong).collect()}
        parts = sorted(known)
        goes_on = {a: b for a, b in zip(parts, parts[1:]) if known[a]["final"] == known[b]["first"]}
        wrong = {a: tuple(known[b]["start"]) for a, b in goes_on.items()
                 if ends.get(a, last) != tuple(known[b]["start"])}
        ends |= wrong
    entered: dict[int, tuple[int, int | None, str | None]] = {}  # state, turn and role initial before a task's first row
    for a, b in goes_on.items():
        state = entered[a][0] if known[a]["one"] and a in entered else 0
        entered[b] = known[a]["exits"][state], known[a]["turn"], known[a]["initial"]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        part, step, waiting = batch.column(0)[0].as_py(), batch.column(0)[0].as_py() << RECORD_BITS, None
        state, turn, initial = entered.get(part, (0, None, None))
        out: list[tuple] = []

        def repaired(own: tuple[object, list[Row]], end: Vector, ends_here: bool) -> None:
            nonlocal step, state, turn, initial
            conv, rows = own
            behind = costs_behind(rows, end, costs)
            for (role, fault, row), after in zip(single_rows(rows), behind[1:], strict=True):
                edits, state = edits_at(after, role, fault, state, costs)
                for edit, cost, new in edits:
                    step += 1
                    if edit == "I":
                        out.append((conv, step, edit, None, ROLES[new], None, cost, None, 0, False))
                        continue
                    gap = 0 if turn is None or row.turn is None else max(0, row.turn - turn - 1)
                    out.append((conv, step, edit, row.turn, ROLES[new] if edit == "R" else None,
                                None if edit == "D" else row.said, cost, fault, gap,
                                initial is not None and initial + role not in IN_ORDER))
                    turn, initial = row.turn, role
            if ends_here:
                for edit, cost, new in edits_at(end, None, None, state, costs)[0]:
                    step += 1
                    out.append((conv, step, edit, None, ROLES[new], None, cost, None, 0, False))
                state, turn, initial = 0, None, None

        for own in conversations_in(chain([batch], batches)):
            if waiting:
                repaired(waiting, last, True)
            waiting = own
            if len(out) > 10_000:
                yield batch_of(out, edit_schema)
                out.clear()
        repaired(waiting, ends.get(part, last), part not in goes_on)
        yield batch_of(out, edit_schema)

    # Edits without a text get a key of their own, so that they don't meet in one task.
    edits = ordered.mapInArrow(edited, edit_rows).withColumn("said", F.coalesce("said", F.col("step").cast("string")))
    said = named.groupBy("said").agg(F.any_value(F.struct("role", "text")).alias("was"))
    return edits.join(said, "said", "left").select(
        F.col("conv").alias(conv), "step", "edit", F.col("turn").alias(turn),
        F.coalesce(edits["role"], "was.role").alias(role),
        F.when(F.col("edit") == "I", "").otherwise(F.col("was.text")).alias(text), "cost", "fault", "gap", "illegal")


def summaries(edits: DataFrame, conv: str = "conv_id") -> DataFrame:
    """What was wrong with each conversation, its edits' initials as ``audit``, and a checksum of the repaired one.

    ``repaired_sha256`` covers ``role:text`` of the turns that remain, joined by
    line ends. Conversations are read as a stream, so only the audit of one is
    held in memory.
    """
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    result = StructType([edits.schema[conv], *(StructField(name, LongType()) for name in names),
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    schema = to_arrow_schema(result)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(column.to_pylist() for column in b.columns), strict=True))
        out = []
        for conv, own in groupby(rows, key=lambda row: row[0]):
            counts, audit, digest, between = dict.fromkeys(names, 0), [], hashlib.sha256(), b""
            for _, _, edit, role, text, cost, fault, gap, illegal in own:
                counts["gaps"] += gap
                counts["cost"] += cost
                counts["illegal"] += illegal
                if fault:
                    counts[fault] += 1
                audit.append(edit)
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            out.append((conv, *counts.values(), "".join(audit), digest.hexdigest()))
            if len(out) == 1000:
                yield batch_of(out, schema)
                out = []
        yield batch_of(out, schema)

    columns = ["step", "edit", "role", "text", "cost", "fault", "gap", "illegal"]
    return edits.select(conv, *columns).repartition(conv).sortWithinPartitions(conv, "step").mapInArrow(
        summed, result)
