"""Finding and repairing faults in the structure of conversations.

A sound conversation is empty, or has an optional system message followed by
turns of a user and an assistant.  Messages can be blank, repeat an earlier one, or
break off without a closing mark.  The cheapest repair keeps, relabels, deletes
and inserts messages.

What a repair costs depends only on the roles and faults of the messages still to
come.  So every conversation is written as a signature of one letter per message,
and signatures that end alike share automaton nodes: sorted from their ends,
each task adds only the nodes that differ from the signature before.  The cost to
go and the best edit of a node are worked out once for each state of the grammar,
for all conversations that end that way.

Messages are read in the order of turn (NULLs first), role and a digest of the
text.  One task reads a conversation in that order as a stream; it keeps a few
bytes per message, never the texts.

Defined cases: a NULL role or text counts as one space; messages with a NULL
conversation id form one conversation; repeated rows are repeated messages; an
empty table gives no rows; very long texts only pass through; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmart.llm.common import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; a message kept as it is costs nothing

# States of the grammar: 0 at the start, 1 after a system, 2 after a user, 3 after an assistant message.
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
WRITTEN = {0: 2, 1: 2, 2: 3, 3: 2}  # what a relabelled or inserted message leads to
ROLE_AFTER = {2: "user", 3: "assistant"}
COMPLETE = (0, 3)
SOUND_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
BLANK, DUPLICATE, CUT = 1, 2, 3

# Cost to go and best edit for each state of the grammar.
Node = tuple[tuple[float, str], ...]

COUNTS = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal")]
SIGNATURE = pa.schema([("conv_id", pa.int64()), ("ending", pa.string()), *COUNTS])
PLAN = pa.schema([("conv_id", pa.int64()), *COUNTS, ("cost", pa.int64()), ("audit", pa.string())])
MESSAGES = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _with_insertions(best: list[tuple[float, str]]) -> Node:
    """Let every state also insert the message it waits for; no more than two in a row are ever worth it."""
    for _ in range(2):
        best = [min(own, (INSERT + best[WRITTEN[state]][0], "I")) for state, own in enumerate(best)]
    return tuple(best)


LAST = _with_insertions([(0, "") if state in COMPLETE else (float("inf"), "") for state in range(4)])


def node_before(symbol: str, after: Node) -> Node:
    """The node of a message followed by what ``after`` stands for."""
    best = []
    for state in range(4):
        edits = [(DELETE + after[state][0], "D")]
        if symbol != "x":
            extra = TRUNCATED if symbol.isupper() else 0
            edits.append((REROLE + extra + after[WRITTEN[state]][0], "R"))
            if (symbol.lower(), state) in KEPT:
                edits.append((extra + after[KEPT[symbol.lower(), state]][0], "K"))
        best.append(min(edits))  # equal costs: the edit that is first in the alphabet
    return _with_insertions(best)


class SuffixAutomaton:
    """The nodes of one signature at a time; the next signature keeps those of the ending it shares."""

    def __init__(self):
        self.ending, self.nodes = "", [LAST]

    def repair(self, ending: str) -> tuple[int, str]:
        """Cost and edits of the best repair of a signature that is written from its end."""
        shared = len(commonprefix((self.ending, ending)))
        del self.nodes[shared + 1:]
        for symbol in ending[shared:]:
            self.nodes.append(node_before(symbol, self.nodes[-1]))
        self.ending = ending
        state, left, edits = 0, len(ending), []
        while edit := self.nodes[left][state][1]:
            edits.append(edit)
            if edit in "IR":
                state = WRITTEN[state]
            elif edit == "K":
                state = KEPT[ending[left - 1].lower(), state]
            left -= edit != "I"
        return self.nodes[-1][0][0], "".join(edits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 5_000, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows in batches that are bounded in number and, by their texts, in length."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == size or length > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)


def _messages(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"),
                                F.sha2(text, 256).alias("digest"), text.alias("text"))


ORDER = ("turn", "role", "digest")  # ascending, so NULL turns come first


def signatures(conversations: DataFrame) -> DataFrame:
    """Each conversation's signature from its end, and its faults by kind."""
    text, seen = F.col("text"), Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    own = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
           .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(0))
    repeated = (F.row_number().over(seen) > 1) & (F.col("own") != BLANK)
    # The texts stay where they are: only their digests and marks are shuffled, once.
    ordered = (_messages(conversations).select("conv_id", *ORDER, own.alias("own")).repartition("conv_id")
               .withColumn("fault", F.when(repeated, DUPLICATE).otherwise(F.col("own")))
               .sortWithinPartitions("conv_id", *ORDER)
               .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[tuple]:
            for conv_id, messages in groupby(_rows(batches), itemgetter(0)):
                signature, faults, illegal, distinct, first, before, last_turn = [], [0] * 4, 0, 0, None, None, None
                for _, turn, initial, fault in messages:
                    faults[fault] += 1
                    illegal += before is not None and (before, initial) not in SOUND_PAIRS
                    before = initial
                    if turn is not None and turn != last_turn:
                        first, last_turn, distinct = turn if first is None else first, turn, distinct + 1
                    known = initial if initial in ("s", "u", "a") else "o"
                    signature.append("x" if fault in (BLANK, DUPLICATE) else known.upper() if fault == CUT else known)
                gaps = last_turn - first + 1 - distinct if distinct else 0
                yield conv_id, "".join(reversed(signature)), gaps, *faults[1:], illegal

        yield from _batches(summaries(), SIGNATURE)

    return ordered.mapInArrow(read, _ddl(SIGNATURE))


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation, and cost and edits (Keep, Rerole, Delete, Insert) of its cheapest repair."""
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton()
        endings = groupby(_rows(batches), itemgetter(1))
        yield from _batches(((conv_id, *faults, *found) for ending, rows in endings for found in [automaton.repair(ending)]
                             for conv_id, _, *faults in rows), PLAN)

    # Very many conversations can have one signature, so their ids take part in dealing them out.
    return (materialize(signatures(conversations)).repartitionByRange("ending", "conv_id")
            .sortWithinPartitions("ending", "conv_id").mapInArrow(plan, _ddl(PLAN)))


def repaired(edits: str, messages: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts of a conversation after its edits."""
    state, messages = 0, iter(messages)
    for edit in edits:
        role, text = next(messages) if edit != "I" else ("", "")
        if edit != "D":
            state = KEPT[role[0], state] if edit == "K" else WRITTEN[state]
            yield role if edit == "K" else ROLE_AFTER[state], text


def _repair_all(conversations: DataFrame, plans: DataFrame, write: Callable[[tuple, Iterator[tuple[str, str]]], Iterable[tuple]],
                schema: pa.Schema) -> DataFrame:
    """What ``write`` makes of each plan and its repaired conversation.

    A plan travels once, ahead of its conversation's messages, which are read as a stream.
    """
    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written() -> Iterator[tuple]:
            for _, rows in groupby(_rows(batches), itemgetter(0)):
                plan = tuple(next(rows)[3].values())
                yield from write(plan, repaired(plan[-1], ((role, text) for _, role, text, _ in rows)))

        yield from _batches(written(), schema)

    plan = F.struct(*PLAN.names)
    ahead = plans.select("conv_id", F.lit(0).alias("part"), plan.alias("plan"))
    rows = ahead.unionByName(_messages(conversations).withColumn("part", F.lit(1)), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER)
            .select("conv_id", "role", "text", "plan").mapInArrow(replay, _ddl(schema)))


def repaired_messages(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of the repaired conversations, numbered from 0."""
    return _repair_all(conversations, plans, lambda plan, messages: (
        (plan[0], place, role, text) for place, (role, text) in enumerate(messages)), MESSAGES)


def repaired_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The plans with a SHA-256 of each repaired conversation, written as lines of role:text."""
    def digest(plan: tuple, messages: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        total = sha256()
        for place, (role, text) in enumerate(messages):
            total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield *plan, total.hexdigest()

    return _repair_all(conversations, plans, digest, PLAN.append(pa.field("repaired_sha256", pa.string())))
