"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their format's own check (Luhn digit, IBAN
remainder, calendar, number plan) are numbered within their format, moved by a
keyed Feistel permutation of that range, and written back in the same layout. The
pseudonym is again valid, different values never get the same one, and equal
values get equal ones in every document, so that links between documents remain.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from itertools import chain
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame

from capacity_engine.llm.batches import slices

FEISTEL_ROUNDS = 8
FIRST_DAY = date(1900, 1, 1).toordinal()
DAYS = date(2100, 1, 1).toordinal() - FIRST_DAY
LOWER, UPPER, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "0123456789abcdef"

HAS_DIGIT = re.compile(r"\d")
IN_GROUPS = re.compile(r"\w{4,}(?:[ -]\w{4,})*(?:[ -]\w{1,3})?")

Permute = Callable[[int, int], int]


def feistel(value: int, size: int, key: bytes) -> int:
    """Move ``value`` to another place in ``range(size)``, one to one for a given key.

    The range is laid out as a square; a step that leaves the range is repeated until it comes back.
    """
    side = isqrt(max(0, size - 1)) + 1
    width = side.bit_length() // 8 + 9
    while True:
        left, right = divmod(value, side)
        for turn in range(FEISTEL_ROUNDS):
            mixed = b"".join(
                blake2b(b"%d/%d/%d/%d" % (turn, part, size, right), key=key).digest() for part in range(width // 64 + 1)
            )
            left, right = right, (left + int.from_bytes(mixed[:width])) % side
        value = left * side + right
        if value < size:
            return value


def _in_layout(layout: str, digits: str) -> str:
    """Put new digits in place of those of ``layout``."""
    following = iter(digits)
    return re.sub(r"\d", lambda _: next(following), layout)


def permute_letters(text: str, permute: Permute, hexadecimal: bool = False) -> str:
    """Exchange letters for letters of the same case and digits for digits; other characters stay."""
    alphabets = [HEX if hexadecimal else next((a for a in (LOWER, UPPER, DIGITS) if c in a), c) for c in text]
    number = 0
    for alphabet, c in zip(alphabets, text):
        number = number * len(alphabet) + alphabet.index(c)
    number = permute(number, prod(map(len, alphabets)))
    out = []
    for alphabet in reversed(alphabets):
        number, at = divmod(number, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def card(match: re.Match, permute: Permute) -> str | None:
    digits = re.sub(r"\D", "", match[0])
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = str(permute(int(digits[1:-1]), 10 ** (len(digits) - 2))).zfill(len(digits) - 2)
    return _in_layout(match[0], digits[0] + body + luhn_digit(digits[0] + body))


def iban(match: re.Match, permute: Permute) -> str | None:
    def remainder(text: str) -> int:
        return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97

    plain = match[0].replace(" ", "")
    if remainder(plain) != 1:
        return None
    body = permute_letters(plain[4:], permute)
    check = 98 - remainder(plain[:2] + "00" + body)
    characters = iter(f"{plain[:2]}{check:02}{body}")
    return "".join(c if c == " " else next(characters) for c in match[0])


def north_american_phone(match: re.Match, permute: Permute) -> str | None:
    digits = re.sub(r"\D", "", match[0])
    country, own = digits[:-10], digits[-10:]

    def assignable(number: str) -> bool:
        return number[0] > "1" and number[3] > "1"

    moved = own
    while moved == own or assignable(moved) != assignable(own):
        moved = f"{permute(int(moved), 10**10):010}"
    return _in_layout(match[0], country + moved)


def international_phone(match: re.Match, permute: Permute) -> str | None:
    digits = re.sub(r"\D", "", match[0])
    if not 9 <= len(digits) <= 15:
        return None
    return _in_layout(match[0], digits[:-7] + f"{permute(int(digits[-7:]), 10**7):07}")


def social_security(match: re.Match, permute: Permute) -> str | None:
    area, group, serial = (int(part) for part in match[0].split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = area - 1 - (area > 666)
    moved, serial = divmod(permute((areas * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999), 9999)
    area, group = moved // 99 + 1, moved % 99 + 1
    return f"{area + (area >= 666):03}-{group:02}-{serial + 1:04}"


def address(match: re.Match, permute: Permute) -> str | None:
    parts = [int(part) for part in match[0].split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 2**32).to_bytes(4)))


def calendar_date(match: re.Match, permute: Permute) -> str | None:
    """A day between 1900 and 2099; with the year last, day before month unless only the other order is valid."""
    parts = re.findall(r"\d+", match[0])
    for year, month, day in [(0, 1, 2)] if len(parts[0]) == 4 else [(2, 1, 0), (2, 0, 1)]:
        try:
            number = date(int(parts[year]), int(parts[month]), int(parts[day])).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= number < DAYS:
            moved = date.fromordinal(permute(number, DAYS) + FIRST_DAY)
            parts[year], parts[month], parts[day] = f"{moved.year}", f"{moved.month:02}", f"{moved.day:02}"
            separator = re.search(r"\D", match[0])[0]
            return separator.join(parts)
    return None


def email(match: re.Match, permute: Permute) -> str | None:
    return permute_letters(match[1], permute) + match[2]


def credential(match: re.Match, permute: Permute) -> str | None:
    return match[1] + permute_letters(match[2], permute, hexadecimal=not match[2].strip(HEX))


FORMATS: dict[str, tuple[str, Callable[[re.Match, Permute], str | None]]] = {
    "email": (r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]+)(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", email),
    "credential": (
        r"((?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key))[\"']?\s*[=:]\s*[\"']?)([A-Za-z0-9_+/-]{8,})",
        credential,
    ),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", iban),
    "card": (r"(?<![\d.])(?:[3-6]|2(?=[ -]?[2-7]))(?:[ -]?\d){12,18}(?![\d.]\d)(?!\d)", card),
    "phone": (r"(?<![\d.])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?|(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-])\d{4}(?!\d)", north_american_phone),
    "international phone": (r"(?<!\d)\+[2-9]\d(?:[ .()-]{0,2}\d){7,13}(?!\d)", international_phone),
    "social security": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", social_security),
    "ip address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", address),
    "date": (r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?([./-])\d\d?\1\d{4})(?![\d/-])", calendar_date),
}


def shorter_matches(match: re.Match) -> Iterator[re.Match]:
    """Matches from the same start that end at an earlier separator, longest first."""
    for separator in reversed([*re.finditer("[ -]", match[0])]):
        if shorter := match.re.fullmatch(match.string, match.start(), match.start() + separator.start()):
            yield shorter


class Pseudonymizer:
    """Replaces values of all formats under one key."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()
        self.formats = [(name, re.compile(pattern), replace) for name, (pattern, replace) in FORMATS.items()]

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """The new text and the kind, start and length of every value in the old one, in order."""
        found: dict[int, tuple[int, str, str]] = {}
        taken: list[tuple[int, int]] = []  # in order, without overlaps
        has_digit = HAS_DIGIT.search(text) is not None
        for name, pattern, replace in self.formats:
            if not {"email": "@" in text, "credential": "=" in text or ":" in text}.get(name, has_digit):
                continue  # most texts hold nothing of the kind, and this is much faster to see
            at = tried = 0
            while match := pattern.search(text, at):
                at = match.end()
                before = bisect_left(taken, (match.end(),))  # spans that start before the match ends
                if before and taken[before - 1][1] > match.start():
                    continue
                # Another number beside the value, such as a card's expiry date, may have been taken for a part of it.
                # Only usual groups count then: phone numbers in a row would too often pass a check by chance.
                whole = [match] if match.start() >= tried else []
                for own in chain(whole, filter(lambda m: IN_GROUPS.fullmatch(m[0]), chain([match], shorter_matches(match)))):
                    if (new := replace(own, lambda value, size: feistel(value, size, self.key))) is not None:
                        insort(taken, own.span())
                        found[own.start()] = (own.end(), name, new)
                        at = own.end()
                        break
                else:
                    at, tried = match.start() + 1, max(tried, match.end())
        parts, at = [], 0
        for start, (stop, _, new) in sorted(found.items()):
            parts += [text[at:start], new]
            at = stop
        spans = [{"kind": kind, "start": start, "length": stop - start} for start, (stop, kind, _) in sorted(found.items())]
        return "".join([*parts, text[at:]]), spans


@lru_cache(maxsize=4)
def _pseudonymizer(key: str) -> Pseudonymizer:
    return Pseudonymizer(key)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the list ``personal_data`` of what was found.

    ``personal_data`` holds ``kind, start, length`` in characters of the text before. A text without
    personal data is unchanged, and a null text stays null with an empty list. Repeated rows are treated
    alike, an empty table gives an empty result, and a column named ``personal_data`` is replaced.
    Whoever has the key can link pseudonyms to values, so it must be kept secret.
    """
    docs = docs.drop("personal_data")
    names = docs.columns
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())])

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonymizer = _pseudonymizer(key)
        for part in slices(batches, "text"):
            results = [(None, []) if text is None else pseudonymizer.replace(text) for text in part["text"].to_pylist()]
            columns = {name: part[name] for name in names}
            columns["text"] = pa.array([text for text, _ in results], pa.string())
            spans = pa.array([spans for _, spans in results], pa.list_(span))
            yield pa.RecordBatch.from_arrays([*columns.values(), spans], [*names, "personal_data"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(replaced, f"{schema}, personal_data array<struct<kind: string, start: int, length: int>>")
