"""Statistics of whole texts that quality rules and classifiers look at."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillroll.llm.words import (LOWER, NON_SPACE, buffers, mix, scan, span_hashes, spans,
                                windows)

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does an equal one come before it, and is there any equal one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def _per_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set in each row's stretch."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text; a null or empty text has zeros throughout.

    ``n_repeat_words`` counts words within any run of three words that the text
    holds at least twice, the first time included.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line.
    """
    words = scan(texts, NON_SPACE)
    data = words.data
    rows = len(words.first) - 1
    text_at = buffers(texts)[1]
    bytes_in = lambda table: _per_row(table[data], text_at)

    hashes = words.hashes()
    row_of_word = words.rows
    runs, at = windows(words, hashes, 3)
    _, shared = repeated(mix(runs ^ mix(row_of_word[at].astype(np.uint64))))
    in_repeat = np.zeros(len(hashes) + 2, dtype=bool)
    for k in range(3):
        in_repeat[at[shared] + k] = True

    lines = spans(data, text_at, data != 0x0A)
    inked = np.concatenate([[0], np.cumsum(NON_SPACE[data], dtype=np.int64)])
    full = inked[lines.ends] > inked[lines.starts]
    row_of_line = lines.rows[full]
    keys = span_hashes(data, lines.starts[full], lines.ends[full])
    again, _ = repeated(mix(keys ^ mix(row_of_line.astype(np.uint64))))

    seen, _ = repeated(mix(span_hashes(LOWER[data], words.starts, words.ends)
                           ^ mix(row_of_word.astype(np.uint64))))
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": bytes_in(NON_SPACE & (np.arange(256) & 0xC0 != 0x80)),
        "n_symbols": bytes_in(SYMBOLS),
        "n_dup_lines": np.bincount(row_of_line[again], minlength=rows).astype(np.int64),
        "n_repeat_words": _per_row(in_repeat[:len(hashes)], words.first),
        "n_lines": np.bincount(row_of_line, minlength=rows).astype(np.int64),
        "n_new_words": _per_row(~seen, words.first),
        "n_capitals": bytes_in(_between("A", "Z")),
        "n_digits": bytes_in(_between("0", "9")),
        "n_stops": bytes_in(_among(".,;:")),
        "n_marks": bytes_in(_among("!?\"'()[]{}=_/\\-")),
        "n_long_words": _per_row(words.ends - words.starts > 20, words.first),
    }


def _between(low: str, high: str) -> np.ndarray:
    codes = np.arange(256)
    return (codes >= ord(low)) & (codes <= ord(high))


def _among(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))
