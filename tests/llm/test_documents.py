"""Operators that give a row for each document, on odd texts and against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import DOCS, LOWER, components, frame, odd_texts, sentences, words
from tillroll.llm import (decontamination, host_rules, jaccard_join, language_id, language_model, packing,
                          quality_classifier, sentence_pieces, surrogates)
from tillroll.session import checkpoint_root


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def pieces_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


def test_sampled_pieces_decode_and_repeat(odd, empty):
    encoded = sentence_pieces.encode_pieces(odd, pieces_file())
    rows = encoded.collect()
    assert len(rows) == odd.count() and all(r.lossless for r in rows if r.piece_ids is not None)
    back = sentence_pieces.decode_pieces(encoded, pieces_file()).collect()
    assert Counter(map(tuple, back)) == Counter(map(tuple, odd.select("doc_id", "text").collect()))
    again = sentence_pieces.encode_pieces(odd.repartition(5), pieces_file()).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))
    other = sentence_pieces.encode_pieces(odd, pieces_file(), seed=1).collect()
    assert Counter(map(str, rows)) != Counter(map(str, other))
    assert sentence_pieces.encode_pieces(empty, pieces_file()).count() == 0


def test_sampling_follows_the_weights():
    """Of many segmentations of one word, each turns up as often as its weight says."""
    import numpy as np
    import pyarrow as pa

    pieces = sentence_pieces.load_pieces(pieces_file(), 0.3)
    ids, first = sentence_pieces.encode_texts(pieces, pa.array(["there"] * 20_000), np.arange(20_000))
    seen = Counter(tuple(ids[lo:hi]) for lo, hi in zip(first[:-1], first[1:]))
    weight = dict(zip(pieces.ids.tolist(), pieces.weights.tolist()))
    odds = {path: math.exp(sum(weight[i] for i in path)) for path in seen}
    for path, n in seen.most_common(5):
        assert n / 20_000 == pytest.approx(odds[path] / sum(odds.values()), abs=0.02)


def test_contamination_equals_plain_search(spark, odd, empty):
    passage = sentences(9, 14)
    items = spark.createDataFrame(
        [(1, passage), (2, "word"), (3, None), (4, ""), (1, passage), (5, sentences(1, 120)[50:140])], "item_id long, text string")
    texts = [*odd_texts(), f"Before {passage.upper()} after", " ".join(passage.split()[:9]), passage[5:], f"{passage} {passage}"]
    got = decontamination.find_contamination(frame(spark, texts), items).collect()
    known = [(i, t.translate(LOWER).split()) for i, t in ((r.item_id, r.text) for r in items.collect()) if t]
    want = []
    for doc_id, text in ((r.doc_id, r.text) for r in frame(spark, texts).collect()):
        own = decontamination_words(text)
        hit, found = set(), set()
        for item, tokens in known:
            size = min(10, len(tokens))
            for k in range(len(tokens) - size + 1):
                for at in range(len(own) - size + 1):
                    if own[at] == tokens[k] and own[at:at + size] == tokens[k:k + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        want.append((doc_id, len(own), len(hit), sorted(found)))
    assert Counter(map(str, want)) == Counter(str((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in got)
    assert decontamination.find_contamination(empty, items).count() == 0
    assert decontamination.drop_contaminated(odd, items.limit(0)).count() == odd.count()


def decontamination_words(text):
    import re
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_host_rules(spark, odd, empty):
    rows = {r.doc_id: r for r in host_rules.apply_host_rules(odd).collect()}
    for doc_id, text in enumerate(odd_texts()):
        own = words(text)
        runs = Counter(zip(own, own[1:], own[2:]))
        places = {k + j for k, run in enumerate(zip(own, own[1:], own[2:])) if runs[run] > 1 for j in range(3)}
        got = rows[doc_id]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(own), sum(map(len, own)), len(places))
    assert rows[12].n_dup_lines == 2 and rows[0].base_failed and rows[5].kept
    good = [sentences(i, 80) for i in range(60)]
    bad = ["short"] * 30
    table = spark.createDataFrame([(i, t, "x", "bad" if i >= 55 else "good", 0) for i, t in enumerate(good + bad)], DOCS)
    kept = {r.doc_id for r in host_rules.apply_host_rules(table).filter("kept").collect()}
    assert kept == set(range(55)), "sound documents of a host that mostly fails go too"
    assert host_rules.apply_host_rules(empty).count() == 0


def test_languages(spark, odd, empty):
    made = {"aa": "abcde", "bb": "vwxyz"}
    texts = [("".join(random.Random(i * 99 + k).choices(made[lang], k=5)), lang) for i, lang in enumerate(made) for k in range(400)]
    docs = spark.createDataFrame([(i, f"{w} {w[:3]} {w[::-1]}", lang, None, 0) for i, (w, lang) in enumerate(texts)], DOCS)
    model = language_id.fit(docs.filter("doc_id % 4 <> 0"))
    held = docs.filter("doc_id % 4 = 0")
    wrong = language_id.identify(held, model).join(held, "doc_id").filter("lang <> lang_pred").count()
    assert wrong == 0
    found = {r.doc_id: r for r in language_id.identify(odd, model).collect()}
    assert {found[i].lang_pred for i in (0, 1, 2, 11)} == {"und"} and found[3].lang_pred in made
    assert language_id.fit(empty) is None
    assert {r.lang_pred for r in language_id.identify(odd, None).collect()} == {"und"}


def test_quality(spark, odd, empty):
    texts = [sentences(i, 40) if i % 3 else " ".join(w + "$$$" for w in sentences(i, 40).split()) for i in range(240)]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(180)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_documents(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(180, 240))
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_documents(odd, model).collect())
    assert quality_classifier.keep_good(docs, model).columns == docs.columns
    plain = quality_classifier.fit(empty, labels)
    assert {r.score for r in quality_classifier.score_documents(odd, plain).collect()} == {0.5}


def test_pair_model_is_a_distribution(spark, empty, scratch_dir):
    texts = [sentences(i, 60, 30) for i in range(40)] + odd_texts()
    folder = "file://" + os.path.join(scratch_dir, "pair-model")
    model = language_model.fit(frame(spark, texts), folder)
    tokens = Counter(w for t in [*texts, texts[0], "no id here"] for w in [*words((t or "").translate(LOWER)), None])
    assert (model.tokens, model.vocabulary) == (sum(tokens.values()), len(tokens))
    import numpy as np
    everything = np.r_[np.arange(model.vocabulary), -1]
    for before in (-1, 0, model.vocabulary // 2, model.vocabulary - 1):
        total = (10.0 ** language_model.token_scores(model, np.full(len(everything), before), everything)).sum()
        assert total == pytest.approx(1, abs=1e-6)
    scored = language_model.score_texts(frame(spark, texts), model).collect()
    assert len(scored) == len(texts) + 2 and all(math.isfinite(r.score) for r in scored)
    assert checkpoint_root(spark)


def test_surrogates(spark, odd, empty):
    # all people, numbers and passwords here are made up for the test
    text = ("Anna Keller (anna.k@mail.test, +1 (212) 555-0100) wrote to John Marsh at 10.20.30.40. Keller paid with "
            "4111 1111 1111 1111; password=hunter22 and ANNA.K@mail.test again.")
    new, marks = surrogates.replace_entities(text, b"k" * 32)
    assert not any(old in new for old in ("Anna", "Keller", "Marsh", "anna.k", "555-0100", "10.20.30.40", "4111 1111", "hunter22"))
    put = [(kind, new[at:at + size]) for kind, at, size in marks]
    people = [name for kind, name in put if kind == "person"]
    assert people[1] == people[4] and len(set(people)) == 4 and people[0] in surrogates.GIVEN["latin", "f"]
    mails = [name.lower() for kind, name in put if kind == "email"]
    assert len(mails) == 2 and len(set(mails)) == 1
    assert surrogates.luhn(dict(put)["card"])
    assert (new, marks) == surrogates.replace_entities(text, b"k" * 32) != surrogates.replace_entities(text, b"o" * 32)
    assert len({surrogates.scramble(f"{i:04}", b"k", "card") for i in range(10_000)}) == 10_000
    safe = surrogates.replace_personal_data(odd, "test")
    assert safe.schema == odd.schema and safe.count() == odd.count()
    assert surrogates.replace_personal_data(empty, "test", marks=True).count() == 0


@pytest.mark.parametrize("text, private", [
    # all people and numbers here are made up for the test
    ("Then Michael Brown met Fatima Haddad.", "Michael Brown Fatima Haddad"),
    ("Gestern rief Frau Dr. Öztürk an.", "Öztürk"),
    ("Hello, my name is Nkechi Obi.", "Nkechi Obi"),
    ("Jean-Luc O'Neill and Guillermo de la Fuente", "Jean-Luc O'Neill Guillermo Fuente"),
    ("Вчера Владимир Кузнецов ушёл.", "Владимир Кузнецов"),
    *((f"Call {number} now", number) for number in (
        "06 12 34 56 78", "0612345678", "030 12345678", "(030) 1234 5678", "0171/1234567", "020 7946 0958", "612 345 678",
        "91 123 45 67", "+33 6 12 34 56 78", "+49 (0)30 1234567")),
    ("Tel.: 612345678", "612345678"),
])
def test_people_and_phones_of_several_countries(text, private):
    new = surrogates.replace_entities(text, b"k" * 32)[0]
    assert not any(part in new for part in (private.split() if private[-1].isalpha() else [private]))
    assert surrogates._suspects(pa.array([text, "plain words"])).tolist() == [True, False]


def test_dates_amounts_and_offices_stay():
    text = "On 01.02.2024 12:30, Herr Präsident spent 612 345 678 € on 0.612 345 items. Mr. The End; Anna The end."
    assert surrogates.replace_entities(text, b"k" * 32) == (text, [])


@pytest.mark.parametrize("text", [
    "Zm9vYmFy+/" * 60_000, "1 " * 100_000, "Aa-" * 60_000, " " * 200_000, "Mr " * 60_000, "a." * 100_000 + "@", "a@" * 100_000])
def test_long_runs_take_linear_time(text):
    start = time.monotonic()
    surrogates.replace_entities(text, b"k" * 32)
    assert time.monotonic() - start < 20


def test_long_secrets_and_bank_accounts_keep_their_form():
    # the secret and the accounts are made up for the test
    new, _ = surrogates.replace_entities("token=" + "aB3/" * 30_000, b"k" * 32)
    assert len(new) == 120_006 and re.fullmatch(r"token=([a-z][A-Z]\d/)+", new) and "aB3/aB3/" not in new
    valid = [f"DE{surrogates.iban_check('DE', account)}{account}" for account in ("370400440532013000", "100000000000000001")]
    assert valid[0] == "DE89370400440532013000"
    for number in valid:
        new = surrogates.replace_entities(f"to {number}.", b"k" * 32)[0][3:-1]
        assert new != number and new[2:4] == surrogates.iban_check("DE", new[4:])
    wrong = surrogates.replace_entities("to DE88370400440532013000.", b"k" * 32)[0][3:-1]
    assert wrong[2:4] != surrogates.iban_check("DE", wrong[4:])


def test_places_named_after_people_stay():
    # the person is made up for the test
    new, _ = surrogates.replace_entities("Maria Brown left Brown County. Brown was glad.", b"k" * 32)
    assert "Brown County" in new and new.count("Brown") == 1


def test_flattened_trees_score_like_the_fitted_model(spark):
    """Also where one branch after another leans to the same side."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector
    import numpy as np
    chain = "\n".join(["Tree 0 (weight 1.0):", *(f"{' ' * k}If (feature 0 <= {k}.0)\nPredict: {k}.0\n{' ' * k}Else (feature 0 > {k}.0)"
                                                 for k in range(4)), "Predict: 9.0"])
    trees = quality_classifier.flatten(chain)
    x = np.arange(6.0)[:, None]
    assert trees.depth == 4
    assert trees.score(x) == pytest.approx(1 / (1 + np.exp(-2 * np.array([0, 1, 2, 3, 9, 9]))))
    pick = random.Random(9)
    rows = [(float(a > 0.3 and b < a or a > 0.9), [a, b]) for a, b in ((pick.random(), pick.random()) for _ in range(400))]
    table = spark.createDataFrame(rows, "label double, x array<double>").withColumn("features", array_to_vector("x"))
    model = GBTClassifier(maxIter=5, maxDepth=4, seed=1).fit(table)
    want = [row.probability[1] for row in model.transform(table).collect()]
    assert quality_classifier.flatten(model.toDebugString).score(np.array([x for _, x in rows])) == pytest.approx(want)


def test_a_rare_language_keeps_its_words(spark):
    """Each language has words of its own; the table is far too small for all words of the common ones."""
    import pyspark.sql.functions as F
    own = {lang: [f"{lang}{''.join(random.Random(f'{lang}{i}').choices(letters, k=5))}" for i in range(300)]
           for lang, letters in (("a", "bcdfg"), ("e", "hjklm"), ("o", "npqrs"))}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(own[lang], k=40))
    rows = [(i, text("ae"[i % 2], i), "ae"[i % 2]) for i in range(400)] + [(i, text("o", i), "o") for i in range(400, 406)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs, keys_per_language=60)
    assert len(model.keys) <= 180
    tests = spark.createDataFrame([(i, text("aeo"[i % 3], -i), "aeo"[i % 3]) for i in range(1, 91)], docs.schema)
    found = language_id.identify(tests, model).join(tests, "doc_id")
    assert found.filter(F.col("lang") == F.col("lang_pred")).count() == 90


def test_packed_rows_give_the_documents_back(odd, empty):
    import numpy as np
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)
    encoding = packing.load_encoding(ranks)
    held = {}
    rows = packing.pack_documents(odd, ranks, row_length=64).collect()
    for row in rows:
        ids, places, ends = np.frombuffer(row.ids, "<i4"), np.frombuffer(row.position_ids, "<i4"), row.cumulative_lengths
        assert len(ids) == len(places) == 64
        for lo, hi, doc, at in zip(ends, ends[1:], row.doc_ids, row.doc_offsets):
            held.setdefault(doc, {})[at] = ids[lo:hi].tolist()
            assert places[lo:hi].tolist() == list(range(hi - lo))
    for doc, text in enumerate(odd_texts()):
        assert sum((held[doc][at] for at in sorted(held[doc])), []) == encoding.encode_ordinary(text or "") + [packing.END_ID]
    assert packing.pack_documents(empty, ranks).count() == 0


def test_best_fit_takes_the_closest_row():
    import numpy as np
    pick = random.Random(4)
    lengths = np.array([pick.randint(1, 50) for _ in range(500)])
    rows = packing.best_fit(lengths, 50)
    free = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [(f, k) for k, f in enumerate(free) if f >= length]
        if not fits:
            free.append(50)
            fits = [(50, len(free) - 1)]
        free[min(fits)[1]] -= length
    assert sorted(free) == sorted(50 - int(lengths[row].sum()) for row in rows)


@pytest.mark.parametrize("block_sets", [4096, 4])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, block_sets):
    """Also where groups are larger than a block, and among copies of copies."""
    base = [sentences(i, 40 + i) for i in range(12)]
    texts = odd_texts() + base
    for i in range(60):
        own = base[i % 4].split()
        for _ in range(i % 5):
            own[random.Random(i).randrange(len(own))] = f"new{i}"
        texts.append(" ".join(own))
    docs = frame(spark, texts)
    monkeypatch.setattr(jaccard_join.linked_sets, "__defaults__", (block_sets,))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        own = words((text or "").translate(LOWER))
        sets.append(set(zip(*(own[k:] for k in range(3)))) if len(own) > 2 else {tuple(own)} - {()})
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    head = components(links, len(sets))
    least = {h: min((rows[i][0] for i in range(len(rows)) if head[i] == h and rows[i][0] is not None), default=None) for h in head}
    want = Counter((rows[i][0], len(sets[i]), least[head[i]]) for i in range(len(rows)))
    got = jaccard_join.group_similar(docs, 3, 80).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want
    assert jaccard_join.group_similar(docs.limit(0)).count() == 0


def test_texts_with_a_common_passage_never_meet_in_one_task(spark, monkeypatch):
    """No task gets the whole of a large group whose texts share half their words but are not alike."""
    passage = sentences(50, 60)
    texts = [f"{passage} {sentences(100 + i, 50)}" for i in range(80)]
    texts += [f"{text} end" for text in texts[:10]]
    largest, link = [], jaccard_join._link

    def watched(members, sets, percent):
        members = members.localCheckpoint()
        largest.append(max((r["count"] for r in members.distinct().groupBy("part").count().collect()), default=0))
        return link(members, sets, percent)

    monkeypatch.setattr(jaccard_join, "_link", watched)
    monkeypatch.setattr(jaccard_join.linked_sets, "__defaults__", (8,))
    docs = spark.createDataFrame([(i, t, None, None, len(t)) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.component_id for r in jaccard_join.group_similar(docs, 3, 80).collect()}
    assert got == {i: i % 80 for i in range(90)}
    assert len(largest) > 2 and max(largest) < 40
