"""Personal data in text, disguised or not, with exact source positions.

Two passes read every text.  The first matches plain identifiers as written.
The second rewrites disguises (look-alike letters, invisible characters,
spelled digits, "at" and "dot" written out) with transducers that remember
where each output character came from, matches the same identifiers in the
rewritten text and maps every new find back to the characters it covers.

Null and empty texts have no finds.  Positions are code points, end exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of identifier, in the order that ties of position take.
KINDS = ("email", "ip", "card", "phone")

SPANS_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("plain", T.BooleanType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("plain", pa.bool_())]))

# Every pattern starts where a greedy run must start, so that long runs of
# digits or letters are read once.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters drawn like Latin ones.
LOOKALIKES = {
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "У": "Y",
    "Х": "X", "Ѕ": "S", "І": "I", "Ј": "J", "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x",
    "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "һ": "h", "ԛ": "q", "ԝ": "w", "к": "k", "м": "m", "т": "t", "п": "n",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Υ": "Y", "Χ": "X", "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u", "χ": "x",
    "‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "−": "-", "∙": ".", "·": ".", "•": ".", "。": ".",
}

#: Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8",
    "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}

_INVISIBLE = re.compile("[\u00ad\u200b\u200c\u200d\u2060\ufeff]+")
_WORD = "(?:" + "|".join(sorted(DIGIT_WORDS, key=lambda w: (-len(w), w))) + ")"
_DIGITS = re.compile(rf"\b({_WORD})\b(?:[ -]+(?={_WORD}\b))?", re.I)
# Searched in lower case, to see whether a text needs rewriting at all: two
# spelled digits in a row, a separator written out, a character to fold.
_SPELLED = re.compile(rf"[ -]{_WORD}[ -]+{_WORD}\b")
_PLUS = re.compile(rf"\bplus[ ]+(?=[0-9]|{_WORD}\b)", re.I)
_DOT = r"(?:dot|punkt|punto|point)"
_BRACKETED = re.compile(rf"[ ]*[\[({{<][ ]*(?:(at|arobase|arroba)|{_DOT})[ ]*[\])}}>][ ]*", re.I)
_SPOKEN_DOT = re.compile(rf"(?<=[A-Za-z0-9])[ ]+{_DOT}[ ]+(?=[A-Za-z0-9])", re.I)
# A spoken "at" needs a spoken dot after it, or a mailbox that no plain word
# resembles before it: "look at page.html" is prose.
_SPOKEN_AT = re.compile(
    rf"(?<=[A-Za-z0-9])[ ]+at[ ]+(?=[A-Za-z0-9-]+(?:[ ]+{_DOT}[ ]+|[ ]*[\[({{<][ ]*{_DOT}[ ]*[\])}}>][ ]*)[A-Za-z])"
    r"|(?<=[0-9])[ ]+at[ ]+(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2})", re.I)
_BRACKET_HINT = re.compile(rf"[\[({{<][ ]*(?:at|arobase|arroba|{_DOT})[ ]*[\])}}>]|[0-9][ ]+at ")
_DOT_HINTS = (" dot ", " punkt ", " punto ", " point ")
_FOLDABLE = re.compile("[\u00a0\u00ad\u00b7\u0250-\U0010ffff]")
_DOTTED = re.compile(r"\.[0-9]+\.[0-9]")


class _Fold(dict):
    """Character table that folds compatibility forms (full-width letters,
    styled letters, digits of any script) and look-alikes to ASCII; filled as
    characters turn up."""

    def __missing__(self, code: int):
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        plain = str(digit) if digit is not None else LOOKALIKES.get(char) or unicodedata.normalize("NFKC", char)
        self[code] = plain if len(plain) == 1 and ord(plain) < 128 and plain != "\n" else char
        return self[code]


_FOLD = _Fold()


class Rewritten:
    """A text under rewriting, with the source position of every piece."""

    def __init__(self, text: str):
        self.text = text
        # Each stage maps its output positions to its input positions.
        self.stages: list[tuple[list[int], list[int], list[int]]] = []

    def sub(self, pattern: re.Pattern, replacement) -> None:
        """Replace each match, remembering the moved positions."""
        pieces, at, source, ends = [], [0], [0], [0]
        last = length = 0
        for m in pattern.finditer(self.text):
            new = replacement(m)
            pieces += (self.text[last:m.start()], new)
            length += m.start() - last
            at.append(length)
            source.append(m.start())
            ends.append(m.end())
            length += len(new)
            at.append(length)
            source.append(m.end())
            ends.append(m.end())
            last = m.end()
        if pieces:
            self.text = "".join([*pieces, self.text[last:]])
            self.stages.append((at, source, ends))

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that made output characters start to end."""
        for at, source, ends in reversed(self.stages):
            i = bisect_right(at, start) - 1
            start = source[i] + (start - at[i])
            i = bisect_right(at, end - 1) - 1
            last = end - 1 - at[i]
            # The replaced piece counts whole; elsewhere positions run on.
            end = ends[i] if ends[i] > source[i] else source[i] + last + 1
        return start, end


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = ord(d) - 48
        total += n if i % 2 == 0 else (2 * n if n < 5 else 2 * n - 9)
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Identifiers as written: (start, kind number, end), leftmost first and
    without overlaps within a kind."""
    found = []
    if "@" in text:
        free = 0  # a mailbox cannot reach into the address before it
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in _MAILBOX:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                free = m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _IP.finditer(text) if _DOTTED.search(text) else ():
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(m.group().count, "0123456789")) <= 15:
                found.append((m.start(), 3, m.end()))
    return found


def undisguised(text: str) -> Rewritten:
    """The text with its disguises rewritten."""
    out = Rewritten(text)
    if not text.isascii() and _FOLDABLE.search(text):
        out.sub(_INVISIBLE, lambda m: "")
        out.text = out.text.translate(_FOLD)
    lower = " " + out.text.lower()
    spelled = _SPELLED.search(lower)
    hint = any(word in lower for word in _DOT_HINTS) or _BRACKET_HINT.search(lower)
    if spelled or hint:
        out.sub(_PLUS, lambda m: "+")
        out.sub(_DIGITS, lambda m: DIGIT_WORDS.get(m[1].lower(), m[0]))
        out.sub(_SPOKEN_AT, lambda m: "@")
        out.sub(_BRACKETED, lambda m: "@" if m[1] else ".")
        out.sub(_SPOKEN_DOT, lambda m: ".")
    return out


def find_spans(text: str | None) -> list[dict]:
    """Every identifier in a text; ``plain`` marks those found as written."""
    if not text:
        return []
    plain = identifiers(text)
    spans = [(start, kind, end, True) for start, kind, end in plain]
    clear = undisguised(text)
    if clear.text != text:
        taken = {kind: [(s, e) for s, k, e in plain if k == kind] for kind in range(4)}
        for start, kind, end in identifiers(clear.text):
            start, end = clear.origin(start, end)
            if not any(s < end and start < e for s, e in taken[kind]):
                spans.append((start, kind, end, False))
    return [{"kind": KINDS[k], "start": s, "end": e, "plain": p} for s, k, e, p in sorted(spans)]


@F.arrow_udf(SPANS_TYPE)
def _spans(texts: pa.Array) -> pa.Array:
    return pa.array([find_spans(t.as_py()) for t in texts], _ARROW_SPANS)


def personal_data(text: Column) -> Column:
    """Array of (kind, start, end, plain) for every identifier in ``text``,
    by start and then kind."""
    return _spans(text)
