"""Repair of conversations, repetitive texts and sum-of-squares packing, against plain versions."""

from __future__ import annotations

import functools
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import DOCS, frame, odd_texts, words
from tillroll.llm import conversation_repair, periodic_runs, sequence_packing
from tillroll.llm.words import NON_SPACE, scan

TURNS = "conv_id long, turn long, role string, text string, cost int, kind string"


def random_turns(seed: int, conversations: int) -> list[tuple]:
    """Made-up turns with all faults; columns that the operator makes itself occur in the input."""
    pick = random.Random(seed)
    rows = []
    for conversation in range(conversations):
        for turn in range(pick.randrange(1, 9)):
            rows.append((conversation or None, pick.choice([turn, turn, turn, turn + 2, None]),
                         pick.choice(["user", "assistant", "system", "tool", "", None]),
                         pick.choice(["Yes.", "no", " \t", None, "What?  \n", "Well!", "and so", "x. y"]), 1, "x"))
    return rows


def plain_repair(turns: list[tuple]) -> tuple:
    """Faults, and the cheapest edits by trying all."""
    names = {"u": "user", "a": "assistant"}
    may_follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    seen, faults = set(), []
    for _, role, text in turns:
        ink = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen
                      else "truncated" if ink[-1] not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(i: int, before: str, inserted: int) -> tuple:
        options = [(0, "", ())] if i == len(turns) and before in ("", "a") else []
        steps = [("I", 2, r, names[r] + ":", i, inserted + 1) for r in "ua" if inserted < 3]
        if i < len(turns):
            _, role, text = turns[i]
            cost, audit, rest = best(i + 1, before, 0)
            options.append((cost + 3, "D" + audit, rest))
            if faults[i] not in ("blank", "duplicate"):
                extra = int(faults[i] == "truncated")
                steps += [("R", 2 + extra, r, f"{names[r]}:{text}", i + 1, 0) for r in "ua"]
                steps += [("K", extra, role[:1], f"{role}:{text}", i + 1, 0)] if role[:1] in tuple("sua") else []
        for letter, price, role, line, to, count in steps:
            if role in may_follow[before]:
                cost, audit, rest = best(to, role, count)
                options.append((cost + price, letter + audit, (line, *rest)))
        return min(options, default=(10 ** 6, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = [turn for turn, _, _ in turns if turn is not None]
    initials = [role[:1] for _, role, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_trying_all_edits(spark):
    rows = random_turns(3, 400)
    groups = defaultdict(list)
    for conversation, turn, role, text, *_ in rows:
        groups[conversation].append((turn, " " if role is None else role, " " if text is None else text))
    by_turn = lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])
    want = {k: plain_repair(sorted(v, key=by_turn)) for k, v in groups.items()}
    want[10 ** 6] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    turns = spark.createDataFrame(rows, TURNS)
    named = turns.select("conv_id").union(spark.createDataFrame([(10 ** 6,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns.repartition(5), named).collect()}
    assert got == want
    edits = conversation_repair.repair_turns(turns)
    assert edits.filter("edit <> 'I'").count() == len(rows)
    assert edits.agg({"cost": "sum"}).first()[0] == sum(w[5] for w in want.values())
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0


def test_a_long_conversation_is_read_as_a_stream(spark):
    """More turns than an Arrow batch holds, with one role missing in the middle."""
    turns = spark.range(25_001).selectExpr(
        "7 AS conv_id", "id AS turn", "IF((id + CAST(id > 12000 AS INT)) % 2 = 0, 'user', 'assistant') AS role",
        "concat(id, '.') AS text")
    report = conversation_repair.repair_report(turns).first()
    assert (report.illegal, report.cost, len(report.audit), report.audit.count("I")) == (1, 2, 25_002, 1)


def plain_runs(text: list[str]) -> list[tuple]:
    """Try every period at every place."""
    runs = {}
    for period in range(1, len(text) // 3 + 1):
        at = 0
        while at + period < len(text):
            start = at
            while at + period < len(text) and text[at] == text[at + period]:
                at += 1
            if at - start + period >= max(24, 3 * period):
                runs.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def repetitive_text(pick: random.Random) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"[:pick.choice([1, 2, 3, 5, 26])]
    some = lambda most: pick.choices(letters, k=pick.randrange(most))
    parts = [(some(12) or ["z"]) * pick.randrange(1, 30) + some(6) for _ in range(pick.randrange(4))]
    return pick.choice([" ", "\n", " \t "]).join(sum(parts, []) * pick.choice([1, 1, 4]))


def test_runs_equal_trying_all_periods():
    pick = random.Random(11)
    texts = [repetitive_text(pick) for _ in range(1500)]
    block = scan(pa.array(texts), NON_SPACE)
    first, length, period = periodic_runs.find_runs(block)
    row = np.searchsorted(block.first, first, side="right") - 1
    got = defaultdict(list)
    for r, *run in zip(row.tolist(), (first - block.first[row]).tolist(), length.tolist(), period.tolist()):
        got[r].append(tuple(run))
    assert [got[i] for i in range(len(texts))] == [plain_runs(words(text)) for text in texts]


def test_report_of_repetitive_texts(spark):
    pick = random.Random(12)
    texts = odd_texts()[:8] + odd_texts()[9:] + [repetitive_text(pick) for _ in range(80)] + ["so it goes on " * 40_000]
    docs = frame(spark, texts).withColumnRenamed("source", "runs").withColumnRenamed("lang", "start")
    got = defaultdict(list)
    for row in periodic_runs.run_report(docs).collect():
        got[row.doc_id].append(tuple(row)[1:])
    for i, text in enumerate(texts[:-1]):
        own = words(text)
        runs = plain_runs(own)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got[i] == [(len(runs), start, length, period, length and 1000 * length // period,
                           digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                           digest(" ".join(w for k, w in enumerate(own) if k not in gone)))] * len(got[i])
    assert len(got[0]) == 2 and len(got[None]) == 1
    assert got[len(texts) - 1][0][:4] == (1, 0, 160_000, 4)
    assert periodic_runs.run_report(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("texts", [odd_texts(), [" ".join(["word"] * (i * 37 % 1900)) for i in range(300)]])
def test_sequences_hold_every_token(spark, texts):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.VOCABULARY_FILE)
    docs = frame(spark, texts).withColumnRenamed("source", "piece").withColumnRenamed("lang", "offset")
    rows = sequence_packing.pack_sequences(docs, vocabulary).collect()
    plain = Tokenizer.from_file(vocabulary)
    pieces, places = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
        places[row.sequence_id].append((row.offset, row.length))
    for doc, text in [*enumerate(texts), (None, "no id here")]:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        want = [(k, lo, hi - lo, zlib.crc32(ids[lo:hi])) for k, (lo, hi) in enumerate(zip(cuts, cuts[1:]))]
        assert sorted(pieces[doc]) == sorted(want * (1 + (doc == 0)))
    for place in places.values():
        place.sort()
        assert [at for at, _ in place] == [sum(n for _, n in place[:k]) for k in range(len(place))]
        assert sum(n for _, n in place) <= 2048
    assert len(places) <= 1 + -(-sum(row.length for row in rows) // 2048)
    assert sequence_packing.pack_sequences(docs.limit(0), vocabulary).count() == 0


def test_pieces_go_where_the_squares_are_least():
    """Every choice is compared with the sum of squares of each alternative."""
    lengths = np.array(random.Random(2).choices(range(1, 30), k=400))
    sequence, offset = sequence_packing.place(lengths, 40)
    free: dict[int, int] = {}
    for piece in np.argsort(-lengths, kind="stable"):
        squares = lambda gaps: sum(gaps.count(g) ** 2 for g in set(gaps) - {0})
        after = lambda s: squares([*(g for k, g in free.items() if k != s), free[s] - int(lengths[piece])])
        options = {s: after(s) for s, gap in free.items() if gap >= lengths[piece]}
        chosen = int(sequence[piece])
        assert (chosen in options) == bool(options)
        assert not options or options[chosen] == min(options.values())
        assert offset[piece] == 40 - free.get(chosen, 40)
        free[chosen] = free.get(chosen, 40) - int(lengths[piece])
