"""Replace personal data and secrets by keyed stand-ins of the same kind and form.

Numbers, addresses and secrets go through a keyed permutation of all values of
their own form, so one value always gets the same stand-in and two values never
share one, in any document, without any table of what was seen.  People are known by
a common given name before a family name, by a title, or by how texts introduce and
sign names.  Their stand-ins come from short lists of the same script and gender;
within a document, they are checked against each other and against the names in it.
"""

from __future__ import annotations

import os
import re
import secrets
from collections.abc import Callable
from hashlib import blake2b
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.given_names import KNOWN
from tillroll.llm.words import byte_class, scan, span_hashes, text_blocks

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ABROAD = r"(?:\+|(?<!\d)00)[1-9]\d{0,2}(?:[ .-]?\(0\))?(?=(?:[ .-]?\d){7,12}(?!\d))(?:[ .-]?\d{1,8}){2,6}"
#: French pairs; area codes as in Germany and Britain; Spanish numbers, which have no 0 in front.
_AT_HOME = (r"(?<![.,/-])(?:0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,10})"
            r"|(?=[(0])(?=(?:[ ()/-]{0,3}\d){8})(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))\d{3,8}(?:[ -]\d{2,5}){0,2}"
            r"|[6-9]\d\d(?: \d\d){3}|[89]\d \d{3} \d\d \d\d|[6-9]\d\d \d{3} \d{3}(?! ?[\d€$£%]))")
ENTITY = re.compile("|".join((
    # sought from the beginning of a run of such characters only, so that long runs take linear time
    r"(?<![A-Za-z0-9._%+-])[._%+-]*+(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*+(?<!\.)@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})",
    r"(?<![A-Za-z0-9])(?P<access_key>(?:AKIA|ASIA)[A-Z0-9]{16})(?![A-Za-z0-9])",
    r"(?i:(?<![a-z])(?:password|passwd|pwd|secret|token|api[_-]?key)\s*[:=]\s*[\"']?)(?P<secret>[^\s\"']{6,})",
    rf"(?<![\w.])(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\w)",
    r"(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
    rf"|\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}|{_ABROAD}|{_AT_HOME})(?!\w)",
    r"(?i:(?<!\w)(?:tel|tél|phone|telephone|téléphone|telefon|teléfono|mobile?|móvil|handy|fax)\b\.?\s?:?\s?)"
    r"(?P<phone_>\(?\d(?:[ ()./-]{0,2}\d){6,12})(?!\w)",
    r"(?<![\w-])(?P<national_id>\d{3}-\d{2}-\d{4})(?![\w-])",
    r"(?<![A-Za-z0-9])(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    r"(?<!\w)(?P<card>\d(?:[ -]?\d){12,18})(?!\w)",
)))

#: Stand-ins: given names by script and gender, and family names by script and gender.
GIVEN = {
    ("latin", "f"): "Anna Maria Emma Laura Julia Sarah Sophie Clara Elena Lucia Marta Alice Helen Nina Rosa Irene".split(),
    ("latin", "m"): "John Peter Paul Thomas Martin David Daniel Lucas Carlos Miguel Pierre Hans Robert James Simon Oscar".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    ("cyrillic", "m"): "Иван Пётр Сергей Алексей Дмитрий Николай Михаил Андрей".split(),
}
FAMILY = {
    ("latin", "f"): "Hale Moreau Keller Vidal Linden Marsh Ortega Brandt Fontaine Rowe Castell Winter Sand Berger Noble Lark".split(),
    ("cyrillic", "f"): "Лескова Орлова Зимина Рощина Белова Громова Ильина Котова".split(),
    ("cyrillic", "m"): "Лесков Орлов Зимин Рощин Белов Громов Ильин Котов".split(),
}
FAMILY["latin", "m"] = FAMILY["latin", "f"]
KIND_OF_NAME = {name: kind for names in (KNOWN, {k: " ".join(v) for k, v in GIVEN.items()})
                for kind, listed in names.items() for name in listed.split()}
TITLES = {
    "f": "Mrs Ms Miss Madam Frau Madame Mme Mlle Mademoiselle Señora Señorita Sra Srta Doña Госпожа госпожа".split(),
    "m": "Mr Mister Sir Herr Herrn Monsieur Señor Sr Господин господин".split(),
    "": "Dr Prof Professor Doktor Doctor Docteur".split(),
}
GENDER_OF_TITLE = {title: gender for gender, titles in TITLES.items() for title in titles}
_OFFICES = "President Präsident Président Presidente Minister Ministre Ministro Chairman Speaker Director Direktor Kollege".split()
#: What is often named after people.
_PLACES = """County City Street Road Avenue Square Bridge Park Lake River Island University College School Hospital Prize
    Award Street Station Airport Company Corporation Foundation Institute Museum Stadium""".replace("\n", " ")
_PLACES = "|".join(_PLACES.split())
_NOT_NAMES = set("""The This That These He She It They We You In On At Is Was And Or But For Of To From With By As If Not
    Der Die Das Ein Eine Sie Er Es Wir Ihr Ich Und Oder Im Am Le La Les Un Une Il Elle Nous Vous Et Ou De Du Des En
    El Los Las Una Ella Del Al Que Se Su Y И В На Он Она Не По""".split())
_UPPER, _LOWER = "A-ZÀ-ÖØ-ÞĀ-ſА-ЯЁ", "a-zß-öø-ÿĀ-ſа-яё"
_NAME = rf"[{_UPPER}](?:['’][{_UPPER}])?[{_LOWER}]+(?:[{_UPPER}][{_LOWER}]+)?(?:-[{_UPPER}][{_LOWER}]+)*"
_BETWEEN = rf" (?:[{_UPPER}]\. )?(?:(?:van|von|der|den|de|la|las|los|del|di|da|du|le|al|el|bin|zu) )*"
_PERSON = re.compile(rf"(?<!\w)(?<!\w-)({_NAME})(?={_BETWEEN}({_NAME})(?!\w))")
_TITLED = re.compile(rf"(?<!\w)((?:(?:{'|'.join(GENDER_OF_TITLE)})\b\.? ?){{1,6}}+)(?<=[ ])(?!(?:{'|'.join(_OFFICES)})\b)"
                     rf"({_NAME})(?:{_BETWEEN}({_NAME}))?(?!\w)")
_INTRODUCED = re.compile(
    r"(?:(?i:(?<!\w)(?:my name is|mein name ist|ich heiße|je m['’]appelle|mon nom est|me llamo|mi nombre es|меня зовут)) "
    r"|(?i:(?<!\w)(?:regards|sincerely|cordialement|grüßen|grüße|saludos|atentamente|уважением)),?[ \t]*\r?\n\s*)()"
    rf"({_NAME})(?:{_BETWEEN}({_NAME}))?(?!\w)")
_CUES = [*GENDER_OF_TITLE, *(form for word in """name heiße appelle nom llamo nombre зовут regards sincerely cordialement grüßen
    grüße saludos atentamente уважением""".split() for form in (word, word.capitalize(), word.upper()))]
_NAME_BYTES = byte_class([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


#: Characters that are permuted as one number; no number with check digits is longer.
LONGEST_NUMBER = 64


def _draw(key: bytes, label: str, value: int, below: int) -> int:
    size = (below.bit_length() + 7) // 8 + 8
    out, n = b"", 0
    while len(out) < size:
        out += blake2b(f"{label}:{n}:{value}".encode(), key=key).digest()
        n += 1
    return int.from_bytes(out[:size], "big") % below


def permute(value: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network on two factors.

    Values beyond the size, which the factors may allow, are permuted again.
    """
    high = 1 << ((size - 1).bit_length() + 1) // 2
    low = -(-size // high)
    while True:
        left, right = divmod(value, low)
        for turn in range(3):
            left = (left + _draw(key, f"{label}/l{turn}", right, high)) % high
            right = (right + _draw(key, f"{label}/r{turn}", left, low)) % low
        value = left * low + right
        if value < size:
            return value


def scramble(text: str, key: bytes, kind: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Another text with a digit for each digit and a letter for each letter, in the same case.

    The results stay among the texts that ``valid`` accepts, as ``text`` has to be,
    and never equal ``text`` in lower case if another one is possible.
    """
    if len(text) > LONGEST_NUMBER:  # part by part, each depending on those before it
        parts, before = [], b""
        for at in range(0, len(text), LONGEST_NUMBER):
            part = text[at:at + LONGEST_NUMBER]
            parts.append(scramble(part, key, f"{kind}/{before.hex()}/"))
            before = blake2b(before + part.lower().encode(), digest_size=16).digest()
        return "".join(parts)
    lower = text.lower()
    slots = [(i, 48, 10) if c.isdigit() else (i, 97, 26) for i, c in enumerate(lower) if c.isascii() and c.isalnum()]
    shape = kind + "".join("9" if c.isdigit() else "a" if c.isascii() and c.isalpha() else c for c in lower)
    size = prod(radix for _, _, radix in slots)
    value = 0
    for i, base, radix in slots:
        value = value * radix + ord(lower[i]) - base
    start = value
    while True:
        value = permute(value, size, key, shape)
        chars, rest = list(lower), value
        for i, base, radix in reversed(slots):
            rest, digit = divmod(rest, radix)
            chars[i] = chr(base + digit)
        if value == start or valid("".join(chars)):
            return "".join(c.upper() if old.isupper() else c for c, old in zip(chars, text))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(c) for c in reversed(digits) if c.isdigit()]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def iban_check(country: str, account: str) -> str:
    """The check digits of a bank account number."""
    digits = "".join(str(int(c, 36)) for c in account.upper() + country if c.isalnum())
    return f"{98 - int(digits + '00') % 97:02}"


def _iban(text: str, key: bytes) -> str:
    """Valid numbers become valid ones, and invalid ones invalid."""
    country, check, account = text[:2], text[2:4], text[4:]
    if check == iban_check(country, account):
        account = scramble(account, key, "iban" + country)
        return country + iban_check(country, account) + account
    return country + scramble(text[2:], key, "iban?" + country, lambda rest: rest[:2] != iban_check(country, rest[2:]))


def _ip(text: str, key: bytes) -> str:
    ranges = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
    parts = [(int(p), *ranges[len(p)]) for p in text.split(".")]
    value = 0
    for number, base, radix in parts:
        value = value * radix + number - base
    value = permute(value, prod(r for _, _, r in parts), key, "ip" + ".".join(str(r) for _, _, r in parts))
    out = []
    for _, base, radix in reversed(parts):
        value, digit = divmod(value, radix)
        out.append(str(base + digit))
    return ".".join(reversed(out))


def stand_in(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity other than a name."""
    if kind == "ip":
        return _ip(text, key)
    if kind == "card":
        good = luhn(text)
        return text[0] + scramble(text[1:], key, kind + text[0], lambda rest: luhn(text[0] + rest) == good)
    if kind == "phone" and text[0] == "+":
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", text)[0]
        return code + scramble(text[len(code):], key, kind + code)
    if kind == "phone" and (zeros := re.match(r"\(?0+", text)):
        return zeros[0] + scramble(text[zeros.end():], key, kind + zeros[0])
    if kind == "access_key":
        return text[:4] + scramble(text[4:], key, kind)
    if kind == "iban":
        return _iban(text, key)
    if kind == "email":
        name, _, host = text.rpartition("@")
        front, _, top = host.rpartition(".")
        return f"{scramble(name + '@' + front, key, kind)}.{top}.example"  # a domain that nobody can own
    return scramble(text, key, kind)


def _names(text: str) -> dict[str, list[str]]:
    """All parts of the names of people in a text, with the names that may stand in for each."""
    found: dict[str, list[str]] = {}

    def add(given: str | None, family: str | None, gender: str) -> None:
        script = "cyrillic" if "Ѐ" <= (given or family)[0] <= "ӿ" else "latin"
        for part, lists in ((given, GIVEN), (family, FAMILY)):
            if part and part not in _NOT_NAMES:
                found.setdefault(part, list(dict.fromkeys(name for g in gender or "fm" for name in lists[script, g])))

    for given, family in (m.groups() for m in _PERSON.finditer(text)):
        kind = KIND_OF_NAME.get(given) or KIND_OF_NAME.get(given.partition("-")[0])
        if kind and family not in _NOT_NAMES:
            add(given, family, kind[1])
    for pattern in (_TITLED, _INTRODUCED):
        for title, first, second in (m.groups() for m in pattern.finditer(text)):
            if first in _NOT_NAMES:
                continue
            gender = "".join(GENDER_OF_TITLE[t] for t in re.findall(r"\w+", title))[:1] or KIND_OF_NAME.get(first, ("", ""))[1]
            if second in _NOT_NAMES:
                second = None
            add(*((first, second) if second or pattern is _INTRODUCED else (None, first)), gender)
    return found


def _people(text: str, key: bytes) -> dict[str, str]:
    """Stand-ins for all parts of the names of people in a text."""
    present = _names(text)
    chosen: dict[str, str] = {}
    for part, names in present.items():
        attempt, tries = 0, 4 * len(names)
        while part not in chosen:
            at = _draw(key, f"{part}/{attempt}", 0, len(names) ** (1 + attempt // tries))
            name = names[at % len(names)]
            while at >= len(names):
                at //= len(names)
                name += "-" + names[at % len(names)]
            if name not in present and name not in chosen.values():
                chosen[part] = name
            attempt += 1
    return chosen


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with stand-ins, and the kind, start and length of each in the new text."""
    people = _people(text, key)
    spans = [(*m.span(m.lastgroup), m.lastgroup.rstrip("_")) for m in ENTITY.finditer(text)]
    if people:
        known = "|".join(sorted(map(re.escape, people), key=len, reverse=True))
        # a family name before another capitalised word, as in "Brown County", is part of another name
        names = re.compile(rf"(?<!\w)(?:{known})(?!\w)(?! (?!(?:{known})(?!\w))(?:{_PLACES})(?!\w))")
        taken = np.zeros(len(text) + 1, dtype=bool)
        for lo, hi, _ in spans:
            taken[lo:hi] = True
        spans += [(*m.span(), "person") for m in names.finditer(text) if not taken[m.start():m.end()].any()]
        spans.sort()
    out, marks, at, size = [], [], 0, 0
    for lo, hi, kind in spans:
        new = people[text[lo:hi]] if kind == "person" else stand_in(kind, text[lo:hi], key)
        out += [text[at:lo], new]
        size += lo - at
        marks.append((kind, size, len(new)))
        size, at = size + len(new), hi
    return "".join([*out, text[at:]]), marks


def _suspects(texts: pa.Array) -> np.ndarray:
    """Texts that may hold an entity: those with a digit, an @, a sign of assignment, a listed name or a cue for one."""
    words = scan(texts, _NAME_BYTES)
    encoded = [name.encode() for name in [*KIND_OF_NAME, *_CUES]]
    ends = np.cumsum([len(name) for name in encoded])
    listed = span_hashes(np.frombuffer(b"".join(encoded), np.uint8), np.r_[0, ends[:-1]], ends)
    named = np.bincount(words.rows[np.isin(words.hashes(), listed)], minlength=len(texts)) > 0
    signs = scan(texts, ~byte_class([*range(0x30, 0x3B), 0x3D, 0x40]))
    return named | (signs.counts > 0)


def replace_personal_data(docs: DataFrame, secret: str, marks: bool = False) -> DataFrame:
    """The rows, with all their columns, after replacing entities in ``text``.

    Texts are searched whole; null stays null.  ``secret`` keys the choice of
    stand-ins: with another one, or without it, they cannot be linked to what they
    replace.  With ``marks``, only ``doc_id`` and ``text`` are returned, and
    ``entities`` tells what was put where.
    """
    key = blake2b(secret.encode(), digest_size=32).digest()

    def run(batches):
        for block in text_blocks(batches):
            texts = block.column("text")
            new, found = texts.to_pylist(), [[] for _ in range(len(texts))]
            for i in np.flatnonzero(_suspects(texts)).tolist():
                new[i], found[i] = replace_entities(new[i], key)
            block = block.set_column(block.schema.get_field_index("text"), "text", pa.array(new, texts.type))
            if marks:
                kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
                rows = [[dict(zip(("kind", "start", "length"), m)) for m in each] for each in found]
                block = pa.record_batch([*block.columns, pa.array(rows, kinds)], names=["doc_id", "text", "entities"])
            yield block

    if not marks:
        return docs.mapInArrow(run, docs.schema)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, text string, entities array<struct<kind: string, start: int, length: int>>")


def secret_key() -> str:
    """What the environment variable CORPUS_SECRET holds; where it is not set, every call draws another one."""
    return os.environ.get("CORPUS_SECRET") or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Every document with stand-ins for personal data, and where they are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return replace_personal_data(docs, secret or secret_key(), marks=True).withColumn("n_entities", F.size("entities"))
