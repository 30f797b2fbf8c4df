"""Repair of conversations: blank, repeated and cut-off turns, and roles that don't alternate.

A sound conversation begins with at most one system turn and then alternates between user and
assistant, ending with the assistant; it may also be empty.  Each turn is kept, given another role
or deleted, and empty turns may be inserted:

    K keep 0    R give the role user or assistant 2    D delete 3    I insert 2

Blank and repeated turns must be deleted, and a cut-off turn that stays costs 1 more.  The cheapest
edits win; of equally cheap ones, those whose letters come first in ASCII order.

They are found by depth-first branch and bound on an explicit stack.  The least cost of repairing
what follows a turn, worked out from the end of the conversation, bounds each branch from below.  A
branch is dropped if it can't beat the best audit so far, or if its turn and state were reached at
the same cost before: steps are tried from the lowest bound and letter on, so what comes later at an
equal cost has the greater letters.  An empty stack proves the result.

Turns are ordered by number, those without one first, then by role and text.  A null role or text
counts as empty, a repeated row as a repeated turn, and rows without a conversation id are left out.
Tasks read conversations as a stream: a turn takes some bytes of memory, and the texts of a
conversation too long for memory wait in a temporary file of the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE, STOPS = " \t\n\v\f\r", (".", "!", "?")
# Texts of one conversation beyond this size wait in a file.
SPOOL_BYTES = 16 << 20
ROWS_PER_BATCH = 1000

START, SYSTEM, USER, ASSISTANT = range(4)
# Where a kept turn leads, by the initial of its role, and where a user or assistant turn made to fit leads.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
FITTED = (USER, USER, ASSISTANT, USER)
FITTED_ROLE = ("user", "user", "assistant", "user")
SOUND_PAIRS = {"su", "ua", "au"}
# What the end of a conversation costs in each state: nothing, or the turns still to insert.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

TURNS = "position long, edit string, fault string, role string, text string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _steps(turn: tuple[str, str | None], state: int) -> Iterator[tuple[int, str, int]]:
    """What can be done with a turn in a state: cost, letter and next state."""
    initial, fault = turn
    yield DELETE_COST, DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    cut = CUT_COST if fault == TRUNCATED else 0
    if initial in KEPT[state]:
        yield cut, KEEP, KEPT[state][initial]
    yield REROLE_COST + cut, REROLE, FITTED[state]


def suffix_bounds(turns: list[tuple[str, str | None]]) -> list[tuple[int, ...]]:
    """The least cost of repairing the turns from each place on, by state."""
    bounds = [AT_END]
    for turn in reversed(turns):
        after = bounds[-1]
        plain = [min(cost + after[then] for cost, _, then in _steps(turn, state)) for state in range(4)]
        bounds.append(tuple(min(plain[s], INSERT_COST + plain[FITTED[s]], 2 * INSERT_COST + plain[FITTED[FITTED[s]]])
                            for s in range(4)))
    return bounds[::-1]


def cheapest_audit(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best edits for turns given as role initial and fault."""
    bounds = suffix_bounds(turns)
    best: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, "", 0, START, 0)]  # number of letters before this one, letter, turn, state, cost
    while stack:
        depth, letter, at, state, cost = stack.pop()
        if cost + bounds[at][state] >= best[0] or cost >= reached.get((at, state), float("inf")):
            continue
        reached[at, state] = cost
        path[depth:] = [letter]
        if at == len(turns) and AT_END[state] == 0:
            best = cost, "".join(path)
            continue
        steps = [(INSERT_COST, INSERT, FITTED[state], at)]
        if at < len(turns):
            steps += [(*step, at + 1) for step in _steps(turns[at], state)]
        # the last one pushed is tried first
        steps.sort(key=lambda s: (s[0] + bounds[s[3]][s[2]], s[1]), reverse=True)
        stack += [(depth + 1, letter, then, to, cost + price) for price, letter, to, then in steps]
    return int(best[0]), best[1]


@dataclass
class Conversation:
    """The turns of one conversation with their faults, and the edits that repair it."""

    roles: list[str] = field(default_factory=list)
    faults: list[str | None] = field(default_factory=list)
    gaps: int = 0
    cost: int = 0
    audit: str = ""
    sizes: list[int] = field(default_factory=list)
    texts: SpooledTemporaryFile = field(default_factory=lambda: SpooledTemporaryFile(SPOOL_BYTES))

    @classmethod
    def read(cls, rows: Iterable[tuple]) -> Conversation:
        """From rows of id, turn number, role and text in the order of the turns."""
        self, seen, numbers, first, last = cls(), set(), 0, None, None
        for _, number, role, text in rows:
            role, text = role or "", text or ""
            body = text.rstrip(SPACE)
            spelled = text.encode()
            digest = hashlib.blake2b(f"{len(role)}:{role}".encode() + spelled, digest_size=16).digest()
            self.faults.append(BLANK if not body else DUPLICATE if digest in seen else
                               None if body.endswith(STOPS) else TRUNCATED)
            seen.add(digest)
            self.roles.append(role)
            self.sizes.append(len(spelled))
            self.texts.write(spelled)
            if number is not None:
                first = number if first is None else first
                numbers += number != last
                last = number
        self.gaps = last - first + 1 - numbers if numbers else 0
        self.cost, self.audit = cheapest_audit([(r[:1], f) for r, f in zip(self.roles, self.faults, strict=True)])
        return self

    def edits(self) -> Iterator[tuple[str, str | None, str | None, str]]:
        """Letter, fault, role after the repair (none if deleted) and text of each edit, in order."""
        self.texts.seek(0)
        at, state = 0, START
        for letter in self.audit:
            fault, text = None, ""
            role = FITTED_ROLE[state]
            if letter != INSERT:
                fault, text = self.faults[at], self.texts.read(self.sizes[at]).decode()
                role = {KEEP: self.roles[at], DELETE: None}.get(letter, role)
                at += 1
            if letter != DELETE:
                state = KEPT[state][role[0]]
            yield letter, fault, role, text

    def report(self) -> tuple:
        """The values of ``REPORT``."""
        initials = [r[:1] for r in self.roles]
        illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:], strict=False))
        digest, mark = hashlib.sha256(), ""
        for _, _, role, text in self.edits():
            if role is not None:
                digest.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
        return (self.gaps, *(self.faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, self.cost,
                self.audit, digest.hexdigest())


def _per_conversation(turns: DataFrame, fields: str, rows_of) -> DataFrame:
    """Rows of ``conv_id`` and ``fields`` that ``rows_of`` gives for each conversation."""
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        made: list[tuple] = []
        size = 0
        for conv_id, group in groupby(rows, itemgetter(0)):
            conversation = Conversation.read(group)
            for row in rows_of(conversation):
                made.append((conv_id, *row))
                size += len(row[-1])
                if len(made) == ROWS_PER_BATCH or size > SPOOL_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), arrow.types)], schema=arrow)
                    made, size = [], 0
            conversation.texts.close()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), arrow.types)], schema=arrow)

    ordered = (turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    return ordered.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit: ``conv_id, position, edit, fault, role, text``.

    The repaired conversation is the rows with a role, by position.
    """
    return _per_conversation(turns, TURNS, lambda c: ((i, *edit) for i, edit in enumerate(c.edits())))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: missing turn numbers, faults, pairs of roles out of order, and the repair.

    Every id in ``conversations`` gets a row, also if none of its turns is left.
    """
    report = _per_conversation(turns, REPORT, lambda c: [c.report()])
    if conversations is None:
        return report
    empty = dict(zip(StructType.fromDDL(REPORT).names, Conversation().report(), strict=True))
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    return ids.join(report, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col(c), F.lit(value)).alias(c) for c, value in empty.items()])
