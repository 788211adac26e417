"""Small corpora that the tests of this folder share; all texts are made up."""

from __future__ import annotations

import random
import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentences(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up text of four-letter words."""
    pick = random.Random(seed)
    names = ["".join(random.Random(i).choices("abdeiklmnorstu", k=4)) for i in range(vocabulary)]
    return " ".join(pick.choice(names) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Texts that are absent, empty, blank, repeated, very long, or of unusual characters."""
    plain = sentences(1, 120)
    return [None, "", " \n\t ", "word", "a b", plain, plain, plain + " end", sentences(2, 30_000), "x" * 9000,
            "Ünï côdé — 漢字かな 🙂 ▁\x00  end", "1 2 3 4 5", "\n\nsame\nsame\nsame\n", sentences(3, 60).upper()]


def frame(spark, texts):
    """A table of documents; the last row has a null id, and the first one comes twice."""
    rows = [(i, t, "en" if i % 3 else None, f"host{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(links, size: int) -> list[int]:
    """The first member of each item's group."""
    head = list(range(size))
    for _ in range(size):
        for a, b in links:
            head[a] = head[b] = min(head[a], head[b])
    return head
