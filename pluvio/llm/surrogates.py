"""Replace personal data in texts by surrogates of the same kind.

Every entity is written as a format (which characters may stand where) and a number among all entities of that format. A keyed
permutation of these numbers gives the surrogate. So

* an entity gets the same surrogate in all documents, however it is spaced or capitalised there (coreference);
* two entities never get the same surrogate, and none gets itself: ``permuted`` has neither collisions nor fixed points, and what leaves
  its format is permuted again;
* e-mail addresses, phone and card numbers keep their form and check digits, names their gender and script.

Nobody can go back from a surrogate without the key. No table of entities is kept, so any task can work on any document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

#: Given names by script and gender: those that are recognised, and what replaces them.
GIVEN_NAMES = {
    ("latin", "female"): "Alice Anna Carmen Charlotte Claire Elena Emily Emma Hannah Isabel Julia Laura Lucia Maria Marie Sarah Sofia Sophie".split(),
    ("latin", "male"): "Carlos Daniel David Edward Hans James Javier John Jonas Jean Louis Lukas Michael Pablo Paul Peter Pierre Robert Thomas William".split(),
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана".split(),
    ("cyrillic", "male"): "Александр Алексей Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Γιώργος Δημήτρης Κώστας Νίκος".split(),
}
_GIVEN = {name: (kind, i) for kind, names in GIVEN_NAMES.items() for i, name in enumerate(names)}

#: Letters that replace each other, so that words stay pronounceable and in their script.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "0123456789", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αειουωη", "βγδζθκλμνξπρστφχψ", "äöü", "áéíóú", "àèìòù"]
_CLASS = {letter: letters for letters in LETTERS for letter in letters}
_HEX = "0123456789abcdef"

_SURNAME = r"[^\W\d_a-zß-ÿа-яёά-ώ][^\W\d_]+"
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": r"""(?<=[=:\s"'])(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{36,}|sk-[\w-]{20,})|(?i:\b(?:token|secret|password|passwd|api[_-]?key)["']?\s*[=:]\s*)["']?(?P<value>[\w+/.~-]{8,})""",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "number": r"(?<![\w.])(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|\d{3}-\d{2}-\d{4})(?!\w)",
    "person": rf"\b(?P<given>{'|'.join(_GIVEN)}) {_SURNAME}",
}
#: One of these is in every text that a pattern can match; looking for them first saves most of the time.
_SIGNS = {"email": re.compile("@"), "secret": re.compile(r"[=:]|AKIA|gh\w_|sk-"), "person": re.compile("|".join(_GIVEN)), **{k: re.compile(r"\d[\d .()-]{5}") for k in ("ip", "phone", "number")}}
_COMPILED = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}


def permuted(key: bytes, domain: str, n: int, x: int) -> int:
    """The number after ``x`` in a keyed cycle through all of 0 to n-1: another one for each ``x``, and never ``x`` itself if n > 1.

    A Feistel network shuffles the numbers below the next power of four; walking on from those of n or more keeps within n.
    The cycle is: shuffle, add one, and shuffle back.
    """
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, size = (1 << half) - 1, half // 8 + 1

    def draw(turn: int, side: int) -> int:
        data = b"%d|%d|%d|%s" % (turn, n, side, domain.encode())
        out = b"".join(blake2b(data, key=key, salt=b"%d" % i).digest() for i in range(size // 64 + 1))
        return int.from_bytes(out[:size], "little") & mask

    def shuffled(x: int, turns: range) -> int:
        while True:
            left, right = x >> half, x & mask
            for turn in turns:
                left, right = right, left ^ draw(turn, right)
            x = right << half | left  # with the sides changed, the same steps in reverse lead back
            if x < n:
                return x

    return shuffled((shuffled(x, range(8)) + 1) % n, range(7, -1, -1))


def _letters(key: bytes, kind: str, text: str, alphabets: Callable[[str], str] = lambda c: _CLASS.get(c, c)) -> str:
    """Replace each character by one of its class; capitals and all characters without a class stay."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    classes = [alphabets(c) for c in low]
    number, n = 0, 1
    for c, letters in zip(low, classes):
        number, n = number * len(letters) + letters.index(c), n * len(letters)
    form = "".join(letters[0] for letters in classes)
    number, out = permuted(key, f"{kind}:{form}", n, number), []
    for c, letters in zip(reversed(text), reversed(classes)):
        number, i = divmod(number, len(letters))
        out.append(letters[i].upper() if c.isupper() else letters[i])
    return "".join(reversed(out))


def _check_digit(digits: str) -> str:
    """The last digit that card numbers have after ``digits`` (Luhn)."""
    return str(-sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10)


def _digits(key: bytes, kind: str, text: str, fixed: int = 0) -> str:
    """Replace all digits but the first ``fixed``, whatever stands between them. A valid check digit stays valid, a wrong one wrong."""
    digits = re.sub(r"\D", "", text)
    card = kind == "number" and len(digits) > 12
    valid = lambda number: card and _check_digit(number[:-1]) == number[-1]
    new = digits
    while True:
        new = new[:fixed] + str(permuted(key, f"{kind}:{digits[:fixed]}", 10 ** len(new[fixed:]), int(new[fixed:]))).zfill(len(new) - fixed)
        if valid(new) == valid(digits):
            break
    rest = iter(new)
    return re.sub(r"\d", lambda _: next(rest), text)


def surrogate(key: bytes, kind: str, match: re.Match) -> str:
    """What replaces a match of the pattern of its kind."""
    text = match[0]
    if kind == "email":
        name, _, host = text.rpartition("@")
        host, _, top = host.rpartition(".")
        return _letters(key, "email", f"{name}@{host}") + "." + top
    if kind == "ip":
        parts = [int(x) for x in text.split(".")]
        new = permuted(key, kind, 1 << 32, int.from_bytes(parts, "big"))
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "phone":
        country = re.match(r"\+(\d{1,3})(?=\D)", text)
        return _digits(key, kind, text, len(country[1]) if country else 0)
    if kind == "number":
        return _digits(key, kind, text)
    if kind in ("person", "given"):
        given, _, surname = text.partition(" ")
        (script, gender), place = _GIVEN[given]
        names = GIVEN_NAMES[script, gender]
        given = names[permuted(key, f"{script} {gender}", len(names), place)]
        return f"{given} {_letters(key, 'surname', surname)}" if surname else given
    value = match["value"] or text
    hexadecimal = re.fullmatch("[0-9a-f]+|[0-9A-F]+", value)
    new = _letters(key, kind, value, (lambda c: _HEX) if hexadecimal else lambda c: _CLASS.get(c, c))
    return text.replace(value, new) if value != text else new


def replace_entities(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the kind of each entity replaced."""
    found = []
    for kind, pattern in _COMPILED.items():
        if _SIGNS[kind].search(text):
            found += [(m.start(), m.end(), kind, m) for m in pattern.finditer(text)]
    if not found:
        return text, []
    # Who is named in full may be called by the given name elsewhere in the text.
    given = {m["given"] for _, _, kind, m in found if kind == "person"}
    if given:
        found += [(m.start(), m.end(), "given", m) for m in re.finditer(rf"\b(?:{'|'.join(sorted(given))})\b", text)]
    out, at, kinds = [], 0, []
    # Where patterns overlap, the entity that begins first counts, then the longest.
    for start, end, kind, match in sorted(found, key=lambda x: (x[0], -x[1])):
        if start >= at:
            out += [text[at:start], surrogate(key, kind, match)]
            kinds.append(kind)
            at = end
    return "".join([*out, text[at:]]), kinds


def replace_private(docs: DataFrame, key: bytes, kinds: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text`` and, if there is such a column, the new length in ``n_chars``.

    Null and empty texts and texts without personal data stay as they are. ``key`` is secret, 16 to 64 bytes; the same key gives
    the same surrogates. With ``kinds``, a column of that name lists the kind of each replaced entity.
    """
    docs = docs.drop(kinds) if kinds else docs
    names = docs.columns
    place, count = names.index("text"), names.index("n_chars") if "n_chars" in names else None

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            found = [replace_entities(t.as_py(), key) if t.is_valid else (None, []) for t in columns[place]]
            columns[place] = pa.array([t for t, _ in found], columns[place].type)
            if count is not None:
                lengths = [len(t) if k else n.as_py() for (t, k), n in zip(found, columns[count])]
                columns[count] = pa.array(lengths, columns[count].type)
            if kinds:
                columns.append(pa.array([k for _, k in found], pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays(columns, [*names, kinds] if kinds else names)

    extra = [StructField(kinds, ArrayType(StringType()))] if kinds else []
    return docs.mapInArrow(replaced, StructType([*docs.schema, *extra]))
