"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch of words in which words ``period`` apart are equal, of at least
``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words, that no neighbouring word extends.

Texts are compressed to a grammar: pairs of symbols that occur often become a new
symbol, the most frequent first, until no pair occurs twice (Re-Pair); what is left is
joined in pairs up to one symbol for each stretch.  Every run lies across the boundary
between the two halves of some symbol.  So runs are sought there alone, once for each
symbol, and hold for all places that the symbol stands for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_stats import repeated
from tillroll.llm.words import NON_SPACE, Words, buffers, mix, per_block, scan, windows

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words a period apart are equal for at least this long in every run.
SURE_MATCH = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS
#: Candidates that are compared at once.
BATCH = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


@dataclass
class Stretches:
    """Stretches of words that may hold runs, one after another with a separator between."""

    symbols: np.ndarray  # a number for each distinct word; separators are all distinct
    stretch: np.ndarray  # the stretch of each place; -1 for separators
    word: np.ndarray     # the word of each place


def repeated_stretches(words: Words) -> Stretches:
    """The words in any window of ``SURE_MATCH`` words that its text holds twice.

    A run consists of such words alone: each of its windows has an equal one a period
    before or behind.  Most texts have none and are left out here.
    """
    hashes = words.hashes()
    keys, at = windows(words, hashes, SURE_MATCH)
    rows = words.rows
    _, shared = repeated(mix(keys ^ mix(rows[at].astype(np.uint64))))
    edge = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edge, at[shared], 1)
    np.add.at(edge, at[shared] + SURE_MATCH, -1)
    inside = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    if not len(inside):
        return Stretches(*(np.zeros(0, np.int64) for _ in range(3)))
    begins = np.r_[True, (np.diff(inside) > 1) | (np.diff(rows[inside]) > 0)]
    number = np.cumsum(begins) - 1
    distinct, symbols = np.unique(hashes[inside], return_inverse=True)
    cuts = np.flatnonzero(begins)[1:]
    separators = len(distinct) + np.arange(len(cuts))
    return Stretches(np.insert(symbols, cuts, separators), np.insert(number, cuts, -1), np.insert(inside, cuts, -1))


@dataclass
class Grammar:
    """Symbols that stand for two others: the first place of each, and all of its places."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    place_symbol: np.ndarray
    place_start: np.ndarray


def compress(text: Stretches) -> Grammar:
    """Replace frequent pairs until none occurs twice, then join what is left.

    Pairs that touch no more frequent pair are replaced in the same round, so rounds
    are few however many symbols the grammar has.  Symbols of fewer than
    ``LEAST_WORDS`` words can't hold a run and are not kept.
    """
    starts = np.flatnonzero(text.stretch >= 0)
    symbols, stretch, ends = text.symbols[starts], text.stretch[starts], starts + 1
    found: list[tuple[np.ndarray, ...]] = [tuple(np.zeros(0, np.int64) for _ in range(5))]
    symbol_count = 0

    def replace(first: np.ndarray, names: np.ndarray) -> None:
        """Join the symbols at ``first`` with the next ones; equal ``names`` are equal pairs."""
        nonlocal symbols, stretch, starts, ends, symbol_count
        _, example, names = np.unique(names, return_index=True, return_inverse=True)
        at = first[example]
        big = ends[at + 1] - starts[at] >= LEAST_WORDS
        number = symbol_count + np.cumsum(big) - 1
        shown = big[names]
        found.append((starts[at][big], ends[at][big], ends[at + 1][big], number[names][shown], starts[first][shown]))
        symbol_count += int(big.sum())
        symbols[first] = symbols.max() + 1 + names
        ends[first] = ends[first + 1]
        stay = np.ones(len(symbols), dtype=bool)
        stay[first + 1] = False
        symbols, stretch, starts, ends = symbols[stay], stretch[stay], starts[stay], ends[stay]

    while len(symbols) > 1:
        joined = stretch[1:] == stretch[:-1]
        pair = np.where(joined, symbols[:-1] * (symbols.max() + 1) + symbols[1:], -1)
        _, pair, count = np.unique(pair, return_inverse=True, return_counts=True)
        rank = count[pair] * len(count) + pair
        rank[~joined | (count[pair] < 2)] = -1
        same = np.r_[False, (rank[1:] == rank[:-1]) & (rank[1:] >= 0)]
        place = np.arange(len(rank))
        alternate = (place - np.maximum.accumulate(np.where(same, 0, place))) % 2 == 0
        around = np.r_[-1, rank, -1]
        first = np.flatnonzero((rank >= 0) & alternate & (rank >= around[:-2]) & (rank >= around[2:]))
        first = first[np.bincount(pair[first], minlength=len(count))[pair[first]] > 1]
        if not len(first):
            break
        replace(first, pair[first])
    while len(symbols) > 1:
        place = np.arange(len(stretch))
        place -= np.maximum.accumulate(np.where(np.r_[True, stretch[1:] != stretch[:-1]], place, 0))
        first = np.flatnonzero((place[:-1] % 2 == 0) & (stretch[1:] == stretch[:-1]))
        if not len(first):
            break
        replace(first, np.arange(len(first)))
    return Grammar(*(np.concatenate(column) for column in zip(*found)))


class Substrings:
    """Names of all substrings whose length is a power of two: equal names, equal words."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.size = len(symbols)
        alone = -1 - np.arange(self.size + 1, dtype=np.int32)
        self.names = []
        level = np.r_[symbols, 0].astype(np.int64)
        level[-1] = -1 - self.size
        active = np.arange(self.size)
        while True:
            _, name, count = np.unique(level[active], return_inverse=True, return_counts=True)
            often = count[name] > 1
            active, name = active[often], name[often]
            names = alone.copy()
            names[active] = name
            self.names.append(names)
            step = 1 << len(self.names) - 1
            if not len(active) or 2 * step > longest:
                break
            active = active[active + step <= self.size]
            active = active[names[active + step] >= 0]
            level = np.zeros(self.size + 1, dtype=np.int64)
            level[active] = names[active].astype(np.int64) * (self.size + 1) + names[active + step]

    def occurrences(self, level: int) -> np.ndarray:
        """Names and places of repeated substrings in one number each, in order."""
        places = np.flatnonzero(self.names[level] >= 0)
        return np.sort(self.names[level][places].astype(np.int64) * (self.size + 1) + places)

    def match_forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.names))):
            names = self.names[level]
            length += (names[a + length] == names[b + length]).astype(np.int64) << level
        return length

    def match_backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``, where ``a < b``."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.names))):
            names, at = self.names[level], a - length - (1 << level)
            length += ((at >= 0) & (names[at] == names[b - length - (1 << level)])).astype(np.int64) << level
        return length


def crossing_runs(grammar: Grammar, text: Substrings) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each symbol: symbol, start and end within it, period.

    At least half of a run lies on one side of the middle: one and a half periods.  So
    a window next to the middle, of half a period at most, occurs again one period away.
    """
    found = [tuple(np.zeros(0, np.int64) for _ in range(4))]
    low, level = 1, 2
    while level < len(text.names):
        high = 8 << level - 1
        keys = text.occurrences(level)
        big = np.flatnonzero(grammar.end - grammar.start >= max(LEAST_WORDS, LEAST_PERIODS * low))
        if not len(big):
            break
        width = 1 << level
        for side in (0, -width):
            anchor = grammar.middle[big] + side
            inside = (anchor >= grammar.start[big]) & (anchor + width <= grammar.end[big])
            inside[inside] = text.names[level][anchor[inside]] >= 0
            symbol, at = big[inside], anchor[inside]
            name = text.names[level][at].astype(np.int64) * (text.size + 1)
            if side:
                bounds = np.maximum(at - high + 1, grammar.start[symbol]), at - low
            else:
                bounds = at + low, np.minimum(at + high - 1, grammar.end[symbol] - width)
            lo, hi = np.searchsorted(keys, name + bounds[0]), np.searchsorted(keys, name + bounds[1], side="right")
            many = np.maximum(hi - lo, 0)
            groups = np.cumsum(many) // BATCH
            for cut in np.split(np.arange(len(many)), np.flatnonzero(np.diff(groups)) + 1):
                which = np.repeat(cut, many[cut])
                other = keys[lo[which] + np.arange(len(which)) - np.repeat(np.cumsum(many[cut]) - many[cut], many[cut])]
                other -= name[which]
                found.append(_extend(grammar, text, symbol[which], np.abs(other - at[which]), bool(side)))
        low, level = high, level + 1
    symbol, start, end, period = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((period, end, start, symbol))
    symbol, start, end, period = symbol[order], start[order], end[order], period[order]
    least = np.r_[True, (np.diff(symbol) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)][:len(symbol)]
    return symbol[least], start[least], end[least], period[least]


def _extend(grammar: Grammar, text: Substrings, symbol: np.ndarray, period: np.ndarray,
            before: bool) -> tuple[np.ndarray, ...]:
    """Runs as long as the symbol allows, for words a period before or behind its middle."""
    left = grammar.middle[symbol] - (period if before else 0)
    right = left + period
    start = np.maximum(left - text.match_backward(left, right), grammar.start[symbol])
    end = np.minimum(right + text.match_forward(left, right), grammar.end[symbol])
    full = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    origin = grammar.start[symbol]
    return symbol[full], (start - origin)[full], (end - origin)[full], period[full]


def maximal_runs(grammar: Grammar, runs: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of runs at all places of their symbols, less the parts of longer ones."""
    symbol, start, end, period = runs
    order = np.argsort(grammar.place_symbol, kind="stable")
    places = grammar.place_symbol[order]
    lo, hi = np.searchsorted(places, symbol), np.searchsorted(places, symbol, side="right")
    which = np.repeat(np.arange(len(symbol)), hi - lo)
    turn = np.arange(len(which)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo)
    origin = grammar.place_start[order][lo[which] + turn]
    start, end, period = start[which] + origin, end[which] + origin, period[which]
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (end.max(initial=0) + 1) + end
    whole = np.r_[True, reach[1:] > np.maximum.accumulate(reach)[:-1]][:len(reach)]
    return start[whole], end[whole], period[whole]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run in a block of texts, in order; words count through the block."""
    text = repeated_stretches(words)
    if not len(text.symbols):
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    grammar = compress(text)
    longest = int(np.bincount(text.stretch[text.stretch >= 0]).max())
    start, end, period = maximal_runs(grammar, crossing_runs(grammar, Substrings(text.symbols, longest)))
    order = np.lexsort((period, start))
    return text.word[start[order]], (end - start)[order], period[order]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repetitions of runs."""
    words = scan(texts, NON_SPACE)
    first, length, period = find_runs(words)
    edge = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(edge, first + period, 1)
    np.add.at(edge, first + length, -1)
    kept = np.cumsum(edge[:-1]) == 0
    row = np.searchsorted(words.first, first, side="right") - 1
    per_text = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    data, offsets = buffers(texts)
    body = data.tobytes()
    out = []
    for i, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        own = body[lo:hi].split()
        if per_text[i + 1] > per_text[i]:
            own = [own[k] for k in np.flatnonzero(kept[words.first[i]:words.first[i + 1]]).tolist()]
        out.append(b" ".join(own))
    spans = pa.StructArray.from_arrays([pa.array(first - words.first[row]), pa.array(length), pa.array(period)],
                                       names=["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(per_text), spans), pa.array(out, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The ``runs`` of each text, and the text ``collapsed`` to one period of each.

    Words lie between ASCII white space and are numbered from 0; runs are in order of
    start, then period.  A word goes if it lies in any run after that run's first
    period; the others are joined by single spaces.  Null and empty texts have no runs
    and collapse to an empty text.  Each row is worked on by itself, whatever its id;
    columns besides ``doc_id`` and ``text`` are ignored.
    """
    def collapse(block: pa.RecordBatch) -> pa.RecordBatch:
        runs, collapsed = _collapse(block.column("text"))
        return pa.record_batch([block.column("doc_id"), runs, collapsed], names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_block(collapse), f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs each text has, its most repetitive one, and digests of all runs and the collapsed text.

    The most repetitive run has the most periods; of equals the first, then the one of
    the shortest period.  Without runs its columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"),
        (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *(r[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n")))
    return (collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
                    (-F.col("best.period")).alias("period"),
                    F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
