"""Finds personal data in texts, also where it is disguised, at its place in the source.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are read from the
text itself. A transducer then rewrites disguises (letters and digits of other scripts
that look like ASCII ones, invisible characters, spelled digits, "at" and "dot") and
notes where each rewritten character came from; what is found in the rewritten text is
mapped back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemart.llm.text_batches import add_columns

Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Every number lies in one such run.
NUMBER_RUN = re.compile(r"[0-9+][0-9+ .()-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain(text: str) -> list[Span]:
    """Undisguised personal data by kind and place; of each kind the leftmost, never overlapping."""
    emails, end, at = [], 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL_PART))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            emails.append(("email", start, domain.end()))
            end = domain.end()
        else:
            end = at + 1
        at = text.find("@", end)
    numbers: dict[str, list[Span]] = {"ip": [], "card": [], "phone": []}
    for run in NUMBER_RUN.finditer(text):
        if run.end() - run.start() < 7:
            continue
        for m in IP.finditer(text, run.start(), run.end()):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                numbers["ip"].append(("ip", m.start(), m.end()))
        for kind, pattern, least, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
            for m in pattern.finditer(text, run.start(), run.end()):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    numbers[kind].append((kind, m.start(), m.end()))
    return [*emails, *numbers["ip"], *numbers["card"], *numbers["phone"]]


DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
#: Cyrillic, Greek and further letters drawn like these Latin ones.
LOOKALIKES = dict(zip("авеікмнорсстухѕјԁһԛԝАВЕІКМНОРСТУХЅЈαορνικτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧɡı", "abeikmhopcctyxsjdhqwABEIKMHOPCTYXSJaopviktuxABEZHIKMNOPTYXgi"))
#: How Unicode names variants of a character that are drawn in another font, width or size.
STYLES = ("<font>", "<wide>", "<small>")
INVISIBLE = "­​‌‍⁠﻿"
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_OPEN, _SHUT = r"(?<!\s)\s*[\[({<]\s*", r"\s*[\])}>]\s*"
#: Spelled digits count only in a row of at least this many, so that prose keeps its words.
LEAST_SPELLED = 4
SPELLED = re.compile(rf"\b(?:plus[ ,-]+)?{_WORD}(?:[ ,-]+(?:{_WORD}\b|[0-9]+)|(?:\s+dot\s+|[ ]*\.[ ]*){_WORD}\b){{{LEAST_SPELLED - 1},}}", re.IGNORECASE)
_LABEL = r"[^\W_](?:[\w-]*[^\W_])?"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_SHUT}|(?<!\s)\s+dot\s+)"
DOT = re.compile(_DOT, re.IGNORECASE)
#: Without this and the letters "dot" no text has a disguised dot; much faster to search than DOT.
BRACKETED_DOT = re.compile(r"[\[({<]\s*\.")
DISGUISED_EMAIL = re.compile(rf"(?:{_OPEN}(?:at|@){_SHUT}|(?<!\s)\s+at\s+|@)(?={_LABEL}(?:(?:{_DOT}|\.){_LABEL})+)", re.IGNORECASE)
#: A name with disguised dots, as it may stand before an "at".
DOTTED_NAME = re.compile(rf"(?<![\w.%+-])[\w.%+-]++(?:{_DOT}[\w.%+-]++)+", re.IGNORECASE)
DOTTED_NUMBERS = re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:(?:{_DOT}|\.)[0-9]{{1,3}}){{3}}(?![0-9])", re.IGNORECASE)
_TOKEN = re.compile(rf"plus|{_WORD}|dot|[0-9]|\.", re.IGNORECASE)
_VALUES = {"plus": "+", "dot": ".", ".": ".", **{w: str(i) for i, w in enumerate(DIGIT_WORDS)}}


def _ascii_like(letter: str) -> str:
    """The ASCII character that this one stands for, nothing for an invisible one, else itself."""
    if letter in INVISIBLE:
        return ""
    if (digit := unicodedata.decimal(letter, None)) is not None:
        return str(digit)
    if letter in LOOKALIKES:
        return LOOKALIKES[letter]
    style = unicodedata.decomposition(letter).split(" ")[0]
    usual = unicodedata.normalize("NFKC", letter)
    drawn_otherwise = style in STYLES or style == "<circle>" and usual.isalpha()
    return usual if drawn_otherwise and len(usual) == 1 and usual.isascii() else letter


#: Characters that _ascii_like changes: digits of other scripts, other fonts and widths, lookalikes and invisible ones.
FOREIGN = {c for c in map(chr, range(0x80, 0x1FBFA)) if _ascii_like(c) != c}


class Rewritten:
    """A text built from pieces of a source, which remembers where each piece came from."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.new, self.old, self.ends = [0], [0], [len(text)]

    def replace(self, changes: list[tuple[int, int, str]]) -> Rewritten:
        """The text with each (start, end, by what) replaced; changes come in order and don't overlap."""
        out, at, length = [], 0, 0
        new, old, ends = [], [], []

        def put(piece: str, start: int, end: int) -> None:
            nonlocal length
            new.append(length)
            old.append(start)
            ends.append(end)
            out.append(piece)
            length += len(piece)

        for start, end, by in changes:
            if start > at:
                put(self.text[at:start], at, start)
            for letter in by:
                put(letter, start, end)
            at = end
        if at < len(self.text):
            put(self.text[at:], at, len(self.text))
        result = Rewritten("".join(out))
        result.new, result.old, result.ends = new or [0], old or [0], ends or [0]
        return result

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters from start to end came from."""
        a, b = bisect_right(self.new, start) - 1, bisect_right(self.new, end - 1) - 1
        copied = self.new[b + 1] - self.new[b] if b + 1 < len(self.new) else len(self.text) - self.new[b]
        whole = copied == self.ends[b] - self.old[b]
        first = self.old[a] + (start - self.new[a])
        return first, self.old[b] + (end - self.new[b]) if whole else self.ends[b]


class Spread:
    """Places in a text that come in order and don't overlap."""

    def __init__(self, places: list[tuple[int, int]]) -> None:
        self.places = places
        self.starts, self.ends = [a for a, _ in places], [b for _, b in places]

    def touching(self, start: int, end: int) -> list[tuple[int, int]]:
        """Those that share a character with the text from start to end."""
        return self.places[bisect_right(self.ends, start) : bisect_left(self.starts, end)]


def undisguise(text: str) -> list[Rewritten]:
    """The steps from `text` to a text without disguises; none where there is no disguise."""
    steps, now = [], text
    if not text.isascii() and (foreign := FOREIGN.intersection(text)):
        steps.append(Rewritten(text).replace([(i, i + 1, _ascii_like(c)) for i, c in enumerate(text) if c in foreign]))
        now = steps[-1].text
    low = now.lower()
    changes = []
    if any(word in low for word in DIGIT_WORDS):
        for row in SPELLED.finditer(now):
            parts = [*_TOKEN.finditer(now, row.start(), row.end())]
            changes += [(m.start(), after, _VALUES.get(m[0].lower(), m[0])) for m, after in zip(parts, [*(p.start() for p in parts[1:]), row.end()])]
    taken = Spread([(a, b) for a, b, _ in changes])
    dots = lambda start, end: [(m.start(), m.end(), ".") for m in DOT.finditer(now, start, end)]
    found = []
    dotted = "dot" in low or BRACKETED_DOT.search(now)
    if "at" in low or "@" in low:
        names = {name.end(): name.span() for name in DOTTED_NAME.finditer(now)} if dotted else {}
        for at in DISGUISED_EMAIL.finditer(now):
            inner = dots(*names[at.start()]) if at.start() in names else []
            label = re.compile(_LABEL).match(now, at.end())
            while label and (dot := DOT.match(now, label.end()) or re.compile(r"\.").match(now, label.end())):
                if not (following := re.compile(_LABEL).match(now, dot.end())):
                    break
                if dot[0] != ".":
                    inner.append((dot.start(), dot.end(), "."))
                label = following
            if inner or at[0] != "@":
                found += [*inner, (*at.span(), "@")]
    if dotted:
        for numbers in DOTTED_NUMBERS.finditer(now):
            found += dots(*numbers.span())
    if found:
        free = [c for c in set(found) if not taken.touching(c[0], c[1])]
        changes = sorted([*changes, *free])
        changes = [c for i, c in enumerate(changes) if not i or changes[i - 1][1] <= c[0]]
    if changes:
        steps.append(Rewritten(now).replace(changes))
    return steps


def find(text: str) -> tuple[list[Span], list[Span]]:
    """Plain personal data, and what is found only without disguises; places are code points of `text`, the end exclusive."""
    base = plain(text)
    if not (steps := undisguise(text)):
        return base, []
    known = {kind: Spread([(a, b) for k, a, b in base if k == kind]) for kind in KINDS}
    more, done = [], dict.fromkeys(KINDS, 0)
    for kind, start, end in plain(steps[-1].text):
        for step in reversed(steps):
            start, end = step.source(start, end)
        # An address that goes on beyond a plain one, through disguised dots, is found as a whole too.
        within = lambda a, b: kind == "email" and start <= a and b <= end and b - a < end - start
        if start >= done[kind] and all(within(a, b) for a, b in known[kind].touching(start, end)):
            more.append((kind, start, end))
            done[kind] = end
    return base, more


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of docs, and arrays of (kind, start, end): `plain_spans` and `disguised_spans`.

    Null and empty texts have none. Every row gives one row; columns of the new names are replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def work(texts: list[str]) -> dict[str, object]:
        found = [find(t) for t in texts]
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return {name: pa.array([as_rows(f[i]) for f in found], kind) for i, name in enumerate(("plain_spans", "disguised_spans"))}

    return add_columns(docs, work, f"plain_spans {SPAN_TYPE}, disguised_spans {SPAN_TYPE}", text_col)


def masked(text: str) -> str:
    """The text with each piece of personal data replaced by its kind, such as <EMAIL>; overlapping ones by the first and longest."""
    out, at = [], 0
    for start, end, kind in sorted(((a, b, k) for spans in find(text) for k, a, b in spans), key=lambda s: (s[0], -s[1], s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with personal data masked in every text; other columns stay, null texts become empty."""
    order = docs.columns
    return add_columns(docs, lambda texts: {text_col: [masked(t) for t in texts]}, f"`{text_col}` string", text_col).select(*order)
