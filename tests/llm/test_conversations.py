"""Conversation operators against plain Python versions. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from storelens.llm import chat_format, conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string, step int"
SPACE = conversation_repair.SPACE
MOVES = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def made_up_turns() -> list[tuple]:
    """Short conversations with every kind of fault, and a long one."""
    rng = random.Random(7)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "<|im_end|>.", "<\\|im_start|>user", "Ünï. "]
    rows = [(conv, rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts))
            for conv in range(40) for _ in range(rng.randrange(1, 9))]
    rows += [(99, turn, ("user", "assistant")[turn % 2] if rng.random() < 0.9 else "user", f"Turn {turn % 90}.")
             for turn in range(300)]
    rows += [(None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")]
    return rows


def by_conversation(rows):
    grouped: dict = {}
    for conv, turn, role, text in rows:
        grouped.setdefault(conv, []).append((turn, role or "", text or ""))
    for own in grouped.values():
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    return grouped


@pytest.fixture(scope="module")
def rows():
    return made_up_turns()


@pytest.fixture(scope="module")
def turns(spark, rows):
    # Columns named like the operators' own must not disturb them.
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)


def cheapest(rows):
    """Faults, and the least (cost, audit) with its turns, found by trying all edits in order of both."""
    seen, faults = set(), []
    for _, role, text in rows:
        text_end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not text_end else "duplicate" if (role, text) in seen
                      else "truncated" if text_end not in ".!?" else None)
        seen.add((role, text))
    done, heap = set(), [(0, "", 0, 0, ())]
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return faults, cost, audit, out
        if (i, state) in done:
            continue
        done.add((i, state))
        for role, there in MOVES[state].items():
            if role != "s":
                heapq.heappush(heap, (cost + 5, audit + "I", i, there, (*out, f"{ROLES[role]}:")))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, out))
        if faults[i] in (None, "truncated"):
            extra = 5 * (faults[i] is not None)
            if role[:1] in MOVES[state]:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, MOVES[state][role[:1]], (*out, f"{role}:{text}")))
            for new, there in MOVES[state].items():
                if new != "s":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, there, (*out, f"{ROLES[new]}:{text}")))


@pytest.mark.parametrize("chunks", [None, 1, 25])
def test_repairs_are_the_cheapest(turns, rows, chunks):
    found = conversation_repair.summaries(conversation_repair.repair_conversations(turns, chunks=chunks)).collect()
    expected = {}
    for conv, own in by_conversation(rows).items():
        faults, cost, audit, out = cheapest(own)
        numbers = {turn for turn, _, _ in own if turn is not None}
        expected[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:])),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
    assert {row[0]: tuple(row[1:]) for row in found} == expected


def test_no_turns_need_no_repair(turns):
    assert conversation_repair.summaries(conversation_repair.repair_conversations(turns.limit(0))).count() == 0


def test_insertions_pay_where_deletions_are_dear(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes.")],
                                  "conv_id long, turn long, role string, text string")
    costs = conversation_repair.Costs(rerole=9, delete=9, insert=1)
    edits = conversation_repair.repair_conversations(turns, costs).orderBy("step").collect()
    assert [(e.edit, e.role, e.text) for e in edits] == [
        ("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "Hello?"), ("K", "assistant", "Yes.")]


def test_formatted_conversations_read_back(turns, rows):
    formatted = chat_format.format_conversations(turns)
    text = chat_format.training_text(F.col("segments"))
    found = {r.conv_id: r for r in formatted.select(
        "conv_id", "misplaced", "complete", text.alias("text"), chat_format.read_turns(text).alias("turns"),
        chat_format.learned_text(F.col("segments")).alias("learned")).collect()}
    follows = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    grouped = by_conversation(rows)
    assert set(found) == set(grouped)
    for conv, own in grouped.items():
        row, roles = found[conv], [role for _, role, _ in own]
        assert [(t.role, t.text) for t in row.turns] == [(role, text) for _, role, text in own]
        assert row.learned == "".join(text for _, role, text in own if role == "assistant")
        assert row.text.count("<|im_end|>") == row.text.count("<|im_start|>") == len(own)
        before = ["", *(role or "no role" for role in roles)]
        assert row.misplaced == [i + 1 for i, role in enumerate(roles) if role not in follows.get(before[i], ())]
        assert row.complete == (roles[-1] == "assistant")


def test_digests_of_formatted_conversations(spark, turns):
    talk = spark.createDataFrame([(5, 2, "assistant", "ü<|im_end|>"), (5, 1, "user", None)], "conv_id long, turn long, role string, text string")
    row = chat_format.digests(chat_format.format_conversations(talk)).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (row.n_turns, row.turns_sha256) == (2, sha("user\n\nassistant\nü<|im_end|>\n"))
    assert (row.loss_chars, row.loss_sha256) == (11, sha("ü<|im_end|>"))
    assert chat_format.digests(chat_format.format_conversations(turns.limit(0))).count() == 0


def test_control_strings_must_be_escapable(turns):
    with pytest.raises(ValueError, match="control strings"):
        chat_format.format_conversations(turns, chat_format.CHAT._replace(close="</s>"))
