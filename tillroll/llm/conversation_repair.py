"""Find the faults of conversations and the cheapest edits that mend their turns.

A mended conversation has the roles system (at most once, first), then user and
assistant in turn, up to an assistant; or no turns at all.  The edits of a turn are

* ``K`` keep it, for nothing; only where its role may follow;
* ``R`` give it the role user or assistant, for 2;
* ``D`` delete it, for 3; blank and repeated turns have to go;
* ``I`` insert an empty turn of user or assistant before it, for 2.

A turn that breaks off adds 1 unless it is deleted.

What is still to be paid behind a turn depends on four states, named for the role
before it.  Less their minimum, these four costs take few values, so a table holds
what every block of ``BLOCK`` turns makes of each of them.  Blocks are looked up from
the last turn to the first, then opened one by one from the first turn on, where the
least letter among equally cheap edits is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 3
SPACES = " \t\n\x0b\x0c\r"

REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: States: before the first turn, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn of user or assistant that may come next in each state.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: What inserting the missing turns costs at the end.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Kinds of turns: none, one that has to go, then those of each role, whole and cut short.
NO_TURN, MUST_GO, WHOLE, BROKEN_OFF, KINDS = 0, 1, 2, 6, 10
ROLE_STATES = (SYSTEM, USER, ASSISTANT, None)

EDITS = ("conv_id {kind}, turn long, edit string, cost long, fault string, initial string, "
         "role string, text string")
REPORT = ("conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


def _choices(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that use up a turn: letter, cost and the state they lead to."""
    yield "D", DELETE, state
    if kind != MUST_GO:
        extra = CUT_SHORT if kind >= BROKEN_OFF else 0
        own = ROLE_STATES[(kind - WHOLE) % 4]
        if own == NEXT[state] or (own == SYSTEM and state == START):
            yield "K", extra, own
        yield "R", REROLE + extra, NEXT[state]


def _before(kind: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Costs in each state before a turn, from those behind it."""
    if kind == NO_TURN:
        return behind
    costs = [min(cost + behind[to] for _, cost, to in _choices(kind, state)) for state in range(4)]
    for _ in range(3):  # up to three turns may be worth inserting
        costs = [min(costs[s], INSERT + costs[NEXT[s]]) for s in range(4)]
    return tuple(costs)


@dataclass
class BlockTables:
    """What blocks of turns, last turn first, make of the costs behind them."""

    vectors: list[tuple[int, ...]]  # costs of the four states, less the least of them
    after: list[list[int]]          # by block and vector: the vector before the block
    inside: np.ndarray              # by block and vector: the vector behind each of its turns
    traced: dict[tuple[int, int, int], tuple[str, int, int]] = field(default_factory=dict)

    def trace(self, vector: int, kind: int, state: int) -> tuple[str, int, int]:
        """The edits before and of a turn, their cost and the state after it."""
        key = vector, kind, state
        if key not in self.traced:
            self.traced[key] = self._trace(*key)
        return self.traced[key]

    def _trace(self, vector: int, kind: int, state: int) -> tuple[str, int, int]:
        if kind == NO_TURN:
            return "", 0, state
        behind = self.vectors[vector]
        before = _before(kind, behind)
        edits, paid = "", 0
        while True:
            cheapest = {letter: (cost, to) for letter, cost, to in _choices(kind, state)
                        if cost + behind[to] == before[state]}
            if "D" not in cheapest and INSERT + before[NEXT[state]] == before[state]:
                edits, paid, state = edits + "I", paid + INSERT, NEXT[state]
                continue
            letter = min(cheapest)
            return edits + letter, paid + cheapest[letter][0], cheapest[letter][1]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    vectors, number, steps = [AT_END], {AT_END: 0}, []
    for vector in vectors:  # grows while new vectors turn up
        row = []
        for kind in range(KINDS):
            costs = _before(kind, vector)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in number:
                number[costs] = len(vectors)
                vectors.append(costs)
            row.append(number[costs])
        steps.append(row)
    step = np.array(steps).T
    code = np.arange(KINDS ** BLOCK)
    now = np.broadcast_to(np.arange(len(vectors)), (len(code), len(vectors)))
    inside = []
    for k in range(BLOCK):
        inside.append(now)
        now = step[(code // KINDS ** k % KINDS)[:, None], now]
    return BlockTables(vectors, now.tolist(), np.stack(inside, axis=2).astype(np.int32))


def vectors_behind(kinds: np.ndarray, vector: int, tables: BlockTables) -> tuple[np.ndarray, int]:
    """The vector behind each turn, last turn first, and the one before them all."""
    padded = np.zeros(-(-len(kinds) // BLOCK) * BLOCK, dtype=np.int64)
    padded[:len(kinds)] = kinds
    blocks = padded.reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK)
    ends = []
    for block in blocks.tolist():
        ends.append(vector)
        vector = tables.after[block][vector]
    return tables.inside[blocks, ends].reshape(-1)[:len(kinds)], vector


def _runs(ids: list) -> Iterator[tuple[int, int]]:
    """Stretches of equal values."""
    begins = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
    return zip(begins, begins[1:] + [len(ids)])


def _look_up_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the vector behind each turn; conversations come one after another, last turn first."""
    tables, before, vector = block_tables(), object(), 0
    for batch in batches:
        ids, kinds = batch.column("conv_id").to_pylist(), batch.column("kind").to_numpy()
        behind = np.zeros(len(ids), dtype=np.int32)
        for lo, hi in _runs(ids):
            if ids[lo] != before:
                before, vector = ids[lo], 0
            behind[lo:hi], vector = vectors_behind(kinds[lo:hi], vector, tables)
        yield batch.append_column("behind", pa.array(behind))


def _open_blocks(schema: pa.Schema):
    """Trace the edits of conversations that come one after another, first turn first."""
    def missing(conversation, state: int, count: int) -> Iterator[tuple]:
        for _ in range(count):
            state = NEXT[state]
            yield conversation, None, "I", INSERT, None, None, NAMES[state], ""

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches):
        tables, now, state = block_tables(), None, START
        for batch in batches:
            rows: list[tuple] = []
            columns = (batch.column(name).to_pylist()
                       for name in ("conv_id", "turn", "role", "text", "fault", "kind", "behind"))
            for conversation, turn, role, text, fault, kind, behind in zip(*columns):
                if now is None or now[0] != conversation:
                    if now:
                        rows += missing(now[0], state, AT_END[state] // INSERT)
                    now, state = (conversation,), START
                edits, cost, to = tables.trace(behind, kind, state)
                inserted = len(edits) - 1 if edits else 0
                rows += missing(conversation, state, inserted)
                edit = edits[-1:]
                if edit == "R":
                    role_now, text_now = NAMES[to], text
                else:
                    role_now, text_now = (role, text) if edit == "K" else (None, None)
                rows.append((conversation, turn, edit, cost - INSERT * inserted, fault,
                             role[:1] if edit else None, role_now, text_now))
                state = to
            yield batch_of(rows)
        if now:
            yield batch_of(list(missing(now[0], state, AT_END[state] // INSERT)))
    return run


@dataclass
class _Tally:
    """What the report says of one conversation, gathered from its edits in order."""

    conversation: object
    faults: dict = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    illegal: int = 0
    cost: int = 0
    audit: list = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)
    turns: int = 0
    first: int | None = None
    last: int | None = None
    initial: str | None = None
    joined: str = ""

    def add(self, turn, edit, cost, fault, initial, role, text) -> None:
        self.cost += cost
        self.audit.append(edit)
        if role is not None:
            self.digest.update(f"{self.joined}{role}:{text}".encode())
            self.joined = "\n"
        if initial is None:
            return
        if fault:
            self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def _report(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tally, done = None, []
    for batch in batches:
        for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if tally is None or tally.conversation != conversation:
                done += [tally.row()] if tally else []
                tally = _Tally(conversation)
            tally.add(*edit)
        if len(done) > 10_000:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done = []
    if tally:
        done.append(tally.row())
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)


def _arrow_schema(columns: str, like: DataFrame) -> tuple[str, pa.Schema]:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    columns = columns.format(kind=like.schema["conv_id"].dataType.simpleString())
    return columns, to_arrow_schema(StructType.fromDDL(columns))


def _with_costs(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns in order within each conversation, with their faults and the costs behind them.

    Text is shuffled once, by conversation; both sorts stay within the partition and
    may spill, and tasks read conversations as streams, so a very long one never has
    to fit in memory.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    if conversations is not None:
        absent = [F.lit(None).cast(t).alias(n) for n, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.unionByName(conversations.select("conv_id").distinct().select("conv_id", *absent))
    ink = F.rtrim(F.col("text"), F.lit(SPACES))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = ("turn", "role", "text", "copy")
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(
        F.col("role").startswith("a"), 2).otherwise(3)
    return (rows.repartition("conv_id")
            .withColumn("copy", F.row_number().over(same))
            .withColumn("fault", F.when(ink == "", "blank").when((F.col("copy") > 1) & ink.isNotNull(), "duplicate")
                        .when(~F.right(ink, F.lit(1)).isin(".", "!", "?"), "truncated"))
            .withColumn("kind", F.when(F.col("text").isNull(), NO_TURN)
                        .when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
                        .otherwise(role + F.when(F.col("fault") == "truncated", BROKEN_OFF).otherwise(WHOLE)))
            .sortWithinPartitions("conv_id", *(F.desc_nulls_last(c) for c in order))
            .mapInArrow(_look_up_blocks, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, "
                        "role string, text string, copy int, fault string, kind int, behind int")
            .sortWithinPartitions("conv_id", *(F.asc_nulls_first(c) for c in order)))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that mend each conversation of ``turns``, one row for each edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns follow each other by number, null first, then by role and text.
    ``role`` and ``text`` are those of the mended conversation, null where a turn is
    deleted; a null role or text counts as one space.  ``fault`` is blank, duplicate
    (same role and text as an earlier turn) or truncated (ends without ``.``, ``!``
    or ``?``).  Turns with a null ``conv_id`` are one conversation.
    """
    columns, schema = _arrow_schema(EDITS, turns)
    return _with_costs(turns, None).mapInArrow(_open_blocks(schema), columns)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cost of mending it, the edits and a digest.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``illegal`` neighbours whose roles may not follow each other.  ``audit`` strings
    the edits together; of equally cheap ones it is the least.  The digest is of the
    mended turns as ``role:text`` lines.  ``conversations`` may name conversations
    to report even if they have no turns.
    """
    _, edits = _arrow_schema(EDITS, turns)
    columns, schema = _arrow_schema(REPORT, turns)
    trace = _open_blocks(edits)
    return _with_costs(turns, conversations).mapInArrow(lambda batches: _report(trace(batches), schema), columns)
