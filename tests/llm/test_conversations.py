"""Conversation repair against an exhaustive search, on made-up turns."""

import hashlib
import random
import re
from heapq import heappop, heappush

from larder.llm import conversations

ROLES = ["system", "user", "assistant", "tool", None]
TEXTS = ["Hello.", "And then", "Sure!", " ", "", None, "Why?\n", "no end "]


def plain_repair(turns):
    """Best (cost, audit, final turns) by uniform-cost search over whole audits."""
    faults, seen = [], set()
    for role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else
                      None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, at, done = heappop(queue)
        initials = "".join(r[:1] or "-" for r, _ in done)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, done, faults
        if audit[-2:] != "II":
            for role in ("user", "assistant"):
                heappush(queue, (cost + 2, audit + "I", at, (*done, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heappush(queue, (cost + 3, audit + "D", at + 1, done))
            if faults[at] in (None, "truncated"):
                cut = faults[at] == "truncated"
                heappush(queue, (cost + cut, audit + "K", at + 1, (*done, (role, text))))
                for new in ("user", "assistant"):
                    heappush(queue, (cost + 2 + cut, audit + "R", at + 1, (*done, (new, text))))
    raise AssertionError


def test_repairs_equal_exhaustive_search(spark):
    draw = random.Random(5)
    made = {i: [(draw.choice([None, *range(9)]), draw.choice(ROLES[:3] * 4 + ROLES), draw.choice(TEXTS[:3] * 3 + TEXTS))
                for _ in range(draw.randrange(1, 7))] for i in range(250)}
    rows = [(i, *turn, "x") for i, turns in made.items() for turn in turns] + [(None, 1, "user", "No id.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in [*made, 999, 999, None]], "conv_id long")
    report = {r.conv_id: r for r in conversations.repair_report(table, ids).collect()}
    edits = {}
    for r in conversations.repair_conversations(table).orderBy("conv_id", "position").collect():
        edits.setdefault(r.conv_id, []).append(r)
    assert set(report) == {*made, 999}
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(report[999])[1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    for i, turns in made.items():
        # nulls sort first, as in Spark
        order = sorted(turns, key=lambda t: [(x is not None, x) if x is not None else (False,) for x in t])
        plain = [(role or "", text or "") for _, role, text in order]
        cost, audit, final, faults = plain_repair(plain)
        numbers = [n for n, *_ in turns if n is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum((a[:1] + b[:1]) not in ("su", "ua", "au") for (a, _), (b, _) in zip(plain, plain[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in final).encode()).hexdigest()
        assert tuple(report[i]) == (i, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal,
                                    cost, audit, digest)
        assert [(e.role, e.text) for e in edits.get(i, []) if e.role is not None] == list(final)
        assert "".join(e.edit for e in edits.get(i, [])) == audit


def test_long_conversation(monkeypatch):
    """Texts beyond the memory limit come back from the file, and the search stays linear."""
    monkeypatch.setattr(conversations, "SPOOL_BYTES", 1000)
    rows = [(1, i, ("user", "assistant")[i % 2 if i != 7 else 0], f"Turn é {i}.") for i in range(20_000)]
    found = conversations.Conversation.read(rows)
    assert (found.cost, found.audit) == (2, "K" * 7 + "R" + "K" * 19_992)
    assert [t for _, _, _, t in found.edits()] == [r[3] for r in rows]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(empty, empty).count() == 0 == conversations.repair_conversations(empty).count()
