"""Format-preserving pseudonyms for personal numbers and dates in text.

A keyed Feistel network permutes the values of one format among themselves: a
phone number becomes another phone number, a valid date another valid date. Equal
values get equal pseudonyms in every document, so records stay linked, and the
holder of the key can reverse the step.
"""

from __future__ import annotations

import calendar
import datetime
import hashlib
import hmac
import re
from bisect import bisect
from collections.abc import Callable, Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField

from resolog.llm.batches import extended_batch, extended_schema, text_slices

ROUNDS = 10
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def permute(value: int, size: int, key: bytes, label: str, undo: bool = False) -> int:
    """A keyed permutation of ``0 .. size - 1``.

    Alternating Feistel rounds work on a rectangle that just holds the range;
    values that leave the range are permuted again until they are back.
    """
    if size < 2:
        return value
    wide = isqrt(size - 1) + 1
    high = -(-size // wide)

    def draw(turn: int, half: int, modulus: int) -> int:
        message = f"{label}|{size}|{turn}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=key, digest_size=32).digest()) % modulus

    while True:
        a, b = divmod(value, wide)
        for turn in range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS):
            sign = -1 if undo else 1
            if turn % 2:
                b = (b + sign * draw(turn, a, wide)) % wide
            else:
                a = (a + sign * draw(turn, b, high)) % high
        value = a * wide + b
        if value < size:
            return value


def luhn_digit(body: str) -> str:
    """The check digit that makes ``body`` a valid card number."""
    total = 0
    for i, c in enumerate(reversed(body)):
        d = int(c) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return str(-total % 10)


def _digits(text: str, key: bytes, label: str, undo: bool, keep: int = 0) -> str:
    """Permute the digits of ``text`` after the first ``keep`` ones; all else stays."""
    digits = "".join(c for c in text if c.isdigit())
    body = digits[keep:]
    tweak = f"{label}|{digits[:keep]}"
    if label == "account" and body[-1] == luhn_digit(body[:-1]):
        changed = str(permute(int(body[:-1]), 10 ** (len(body) - 1), key, "card", undo)).zfill(len(body) - 1)
        changed += luhn_digit(changed)
    elif label == "account":
        # Valid card numbers are taken, so go on until the result is none.
        changed = body
        while changed == body or changed[-1] == luhn_digit(changed[:-1]):
            start = changed
            changed = str(permute(int(changed), 10 ** len(body), key, tweak, undo)).zfill(len(body))
            if changed == start:
                break
    else:
        changed = str(permute(int(body), 10 ** len(body), key, tweak, undo)).zfill(len(body))
    out = iter(digits[:keep] + changed)
    return "".join(next(out) if c.isdigit() else c for c in text)


def _account(m: re.Match, key: bytes, undo: bool) -> str | None:
    return _digits(m[0], key, "account", undo)


def _phone(m: re.Match, key: bytes, undo: bool) -> str | None:
    count = sum(c.isdigit() for c in m[0])
    keep = len(m["country"] or "")
    return _digits(m[0], key, "phone", undo, keep) if 7 <= count - keep and count <= 15 else None


def _address(m: re.Match, key: bytes, undo: bool) -> str | None:
    parts = m[0].split(".")
    if any(int(p) > 255 for p in parts):
        return None
    value = permute(int.from_bytes(bytes(map(int, parts))), 1 << 32, key, "address", undo)
    return ".".join(map(str, value.to_bytes(4)))


def _social(m: re.Match, key: bytes, undo: bool) -> str | None:
    area, group, serial = map(int, m[0].split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    # Areas 1 to 899 without 666, groups 1 to 99, serials 1 to 9999.
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(value, 898 * 99 * 9999, key, "social", undo), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _date(m: re.Match, key: bytes, undo: bool) -> str | None:
    parts = re.split(r"([-/.])", m[0])
    year_first = len(parts[0]) == 4
    year, month, day = (parts[0], parts[2], parts[4]) if year_first else (parts[4], parts[2], parts[0])
    y, mo, d = int(year), int(month), int(day)
    swapped = not year_first and mo > 12 >= d  # month before day
    if swapped:
        mo, d = d, mo
    if not (1900 <= y < 2100 and 1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1]):
        return None
    month_text, day_text = (parts[2], parts[4]) if year_first else (parts[0], parts[2]) if swapped else (parts[2], parts[0])
    short = 1 in (len(month_text), len(day_text))

    def alike(x: datetime.date) -> bool:
        """Whether ``x`` is written, and read back, in the form of this date."""
        if swapped and x.day <= 12:
            return False
        return not short or ((x.month < 10) == (mo < 10) and (x.day < 10) == (d < 10))

    at = datetime.date(y, mo, d).toordinal() - FIRST_DAY
    while True:
        at = permute(at, DAYS, key, "date", undo)
        new = datetime.date.fromordinal(FIRST_DAY + at)
        if alike(new):
            break
    pair = (f"{new.month:0{len(month_text)}d}", f"{new.day:0{len(day_text)}d}")
    middle = pair if year_first or swapped else pair[::-1]
    out = [f"{new.year:04d}", *middle] if year_first else [*middle, f"{new.year:04d}"]
    return parts[1].join(out)


def _code(m: re.Match, key: bytes, undo: bool) -> str | None:
    text = m[0]
    if not any(c.isdigit() for c in text):
        return None
    changed = f"{permute(int(text, 16), 16 ** len(text), key, 'code', undo):0{len(text)}x}"
    return changed.upper() if text.upper() == text else changed


def _mailbox(m: re.Match, key: bytes, undo: bool) -> str | None:
    """Permute letters among letters and digits among digits of the name before the @."""
    name = m["name"]
    sizes = [10 if c.isdigit() else 26 if c.lower() in LETTERS else 1 for c in name]
    value = 0
    for c, size in zip(name, sizes, strict=True):
        value = value * size + (int(c) if size == 10 else LETTERS.index(c.lower()) if size == 26 else 0)
    total = 1
    for size in sizes:
        total *= size
    value = permute(value, total, key, "mail|" + "".join("9" if s == 10 else "a" if s == 26 else c for c, s in zip(name, sizes, strict=True)), undo)
    out = []
    for c, size in zip(reversed(name), reversed(sizes), strict=True):
        value, at = divmod(value, size)
        new = str(at) if size == 10 else LETTERS[at] if size == 26 else c
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out)) + m["host"]


#: Kinds of values in the order in which they claim text: name, pattern, pseudonym.
KINDS: list[tuple[str, str, Callable[[re.Match, bytes, bool], str | None]]] = [
    ("code", r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])", _code),
    ("date", r"(?<![\d./-])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?![\d/-]|\.\d)", _date),
    ("address", r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)", _address),
    ("social", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    ("phone", r"(?<![\w+])(?:\+(?P<country>\d{1,3})[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)", _phone),
    ("phone", r"(?<![\w+])\+(?P<country>\d{1,3})(?:[ .-]?\d{2,4}){3,5}(?!\d)", _phone),
    ("account", r"(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?![\d])", _account),
    ("phone", r"(?<![\w.-])(?P<country>)\d{3}([ .-])\d{3}\2\d{4}(?![\d-])", _phone),
]
MAILBOX = re.compile(r"(?<![\w.+-])(?P<name>[\w.+-]{1,64})(?P<host>@[\w-]+(?:\.[\w-]+)+)", re.ASCII)
NUMBERS = [(name, re.compile(pattern, re.ASCII), new) for name, pattern, new in KINDS]
ANY_NUMBER = re.compile(r"[0-9]")


class Pseudonymizer:
    """Replaces personal values in texts; with ``undo`` it restores them."""

    def __init__(self, key: str, undo: bool = False):
        self.key = hmac.digest(key.encode(), b"pseudonyms", "sha256")
        self.undo = undo

    def _spans(self, text: str) -> Iterator[tuple[int, int, str]]:
        if "@" in text:
            for m in MAILBOX.finditer(text):
                if (new := _mailbox(m, self.key, self.undo)) is not None:
                    yield m.start(), m.end(), new
        for _, pattern, replace in NUMBERS:
            for m in pattern.finditer(text):
                if (new := replace(m, self.key, self.undo)) is not None:
                    yield m.start(), m.end(), new

    def apply(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values it replaced."""
        if "@" not in text and not ANY_NUMBER.search(text):
            return text, 0
        claimed: list[tuple[int, int, str]] = []  # in text order
        for start, end, new in self._spans(text):
            place = bisect(claimed, (start,))
            if (not place or claimed[place - 1][1] <= start) and (place == len(claimed) or end <= claimed[place][0]):
                claimed.insert(place, (start, end, new))
        out, at = [], 0
        for start, end, new in claimed:
            out += [text[at:start], new]
            at = end
        return "".join(out) + text[at:], len(claimed)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", undo: bool = False) -> DataFrame:
    """Replace personal values in ``text_col`` and add ``n_replaced``.

    Covered are card and account numbers of 13 to 19 digits (valid check digits
    stay valid), phone numbers, IPv4 addresses, social security numbers, dates
    from 1900 to 2099 (with or without leading zeros), hexadecimal keys of 32 to 64 digits, and the names of mail
    addresses. What fails validation (30 February, an octet of 300) stays. Null
    texts stay null, texts without such values stay as they are, and repeated
    rows get equal results. An input column named ``n_replaced`` is replaced.
    """
    added = [StructField(text_col, StringType()), StructField("n_replaced", IntegerType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = Pseudonymizer(key, undo)
        for batch in text_slices(batches, text_col):
            done = [(None, 0) if t is None else worker.apply(t) for t in batch[text_col].to_pylist()]
            texts, counts = pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())
            yield extended_batch(batch, {text_col: texts, "n_replaced": counts})

    return docs.mapInArrow(run, extended_schema(docs.schema, added)).select(*docs.drop("n_replaced").columns, "n_replaced")
