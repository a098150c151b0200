"""Conversation repair against a search over all edits, on made-up conversations."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

from regmart.llm.conversation_repair import (SuffixAutomaton, repair_plans, repaired, repaired_digests, repaired_messages,
                                             signatures)

COLUMNS = "conv_id long, turn long, role string, text string, ending string, plan string"
TEXTS = ["Hello there.", "And you?", "cut off", "", " \n", "Fine! ", "One. two", None]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None]


def conversations(n: int) -> list[tuple]:
    rng, rows = random.Random(n), []
    for conv in range(n):
        for turn in range(rng.randint(1, 6)):
            row = (conv, rng.choice([turn, turn, turn, turn + 2]), rng.choice(ROLES), rng.choice(TEXTS), "clash", "clash")
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows + [(None, None, "user", "Who?", None, None), (None, 3, "assistant", "Me.", None, None), (n, None, None, None, None, None)]


def cheapest(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and first edits, by trying edits in the order of cost and alphabet."""
    queue, done = [(0, "", 0, "")], set()  # cost, edits, messages read, initial of the role before
    while True:
        cost, edits, read, role = heappop(queue)
        if read == len(messages) and role in ("", "a"):
            return cost, edits
        if (read, role) in done:
            continue
        done.add((read, role))
        wanted = "a" if role == "u" else "u"
        heappush(queue, (cost + 3, edits + "I", read, wanted))
        if read < len(messages):
            initial, fault = messages[read]
            heappush(queue, (cost + 4, edits + "D", read + 1, role))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                heappush(queue, (cost + 3, edits + "R", read + 1, wanted))
                if initial == wanted or initial == "s" and role == "":
                    heappush(queue, (cost, edits + "K", read + 1, initial))


def plain_report(rows: list[tuple]) -> dict:
    """Faults and repair of each conversation, message by message."""
    out = {}
    digest = lambda text: sha256(text.encode()).hexdigest()
    clean = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows]
    order = lambda m: (m[0] is not None, m[0] or 0, m[1] is not None, m[1] or 0, m[2], digest(m[3]))
    for conv, messages in groupby(sorted(clean, key=order), lambda m: m[0]):
        messages, seen, faults = list(messages), set(), []
        for _, _, role, text in messages:
            last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
            faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
            seen.add((role, text))
        turns = {m[1] for m in messages} - {None}
        initials = [m[2][:1] for m in messages]
        cost, audit = cheapest(list(zip(initials, faults)))
        fixed = "\n".join(f"{r}:{t}" for r, t in repaired(audit, [m[2:] for m in messages]))
        out[conv] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                     sha256(fixed.encode()).hexdigest())
    return out


def test_repairs_are_cheapest(spark):
    rows = conversations(300)
    table = spark.createDataFrame(rows, COLUMNS)
    plans = repair_plans(table)
    found = {r[0]: tuple(r)[1:] for r in repaired_digests(table, plans).collect()}
    assert found == plain_report(rows)
    messages = repaired_messages(table, plans).orderBy("conv_id", "place").collect()
    for _, lines in groupby(messages, lambda m: m["conv_id"]):
        lines = list(lines)
        assert [m["place"] for m in lines] == list(range(len(lines)))
        assert re.fullmatch("s?(ua)+", "".join(m["role"][0] for m in lines))


def test_shared_endings_change_nothing():
    rng = random.Random(2)
    endings = sorted("".join(rng.choice("suaoxSUAO") for _ in range(rng.randint(0, 9))) for _ in range(2000))
    automaton = SuffixAutomaton()
    faults = lambda s: (s.lower(), "blank" if s == "x" else "truncated" if s.isupper() else "")
    for ending in endings:
        assert automaton.repair(ending) == cheapest([faults(s) for s in reversed(ending)])
    assert automaton.repair("au" * 100_000) == (0, "K" * 200_000)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert signatures(nothing).count() == 0 and repaired_digests(nothing, repair_plans(nothing)).count() == 0
