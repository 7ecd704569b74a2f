"""Replace personal data by keyed pseudonyms of the same format.

A value is numbered within all values of its format, and a keyed Feistel network
permutes these numbers.  Equal values get equal pseudonyms in every document, so
records stay linked, and no two values share one.  The result is again valid: a
card number keeps a right check digit, a date is a day of the calendar, an
address has bytes below 256.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import with_results

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9_.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}")
# Keys of 20 characters and more; in shorter ones than 32, marks would take in plain text.
SECRET = re.compile(r"[0-9A-Za-z_-]{32,}|(?<![\w-])[0-9A-Za-z]{20,31}(?![\w-])")
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)")
PIECE = 128  # characters of a long key that are numbered at a time
# Marks may stand between the groups of a phone number, as in noisy text.
ABROAD = re.compile(r"(?:(?<![\w+])\+|(?<![\w+.,-])00(?=[1-9]\d{0,2}[ ./(-]))\(?[1-9]\d*(?:[^\w\n]{1,8}\d+){0,14}")
# Digits after the country code; other countries have up to 15 with the code.
COUNTRY_DIGITS = {"1": (10, 10), "7": (10, 10), "30": (10, 10), "31": (9, 9), "32": (8, 9), "33": (9, 9),
                  "34": (9, 9), "39": (9, 10), "41": (9, 9), "44": (9, 10), "45": (8, 8), "46": (7, 9),
                  "47": (8, 8), "48": (9, 9), "49": (6, 11), "52": (10, 10), "54": (10, 11), "55": (10, 11),
                  "56": (9, 9), "57": (10, 10), "351": (9, 9), "353": (7, 9)}
TWO_DIGIT_CODES = frozenset("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
                            "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
# National numbers.  One in a single piece needs its leading 0, or it looks like any number.
NATIONAL = re.compile(r"(?<![\w+])(?<!\d[.,/-])(?:" + "|".join([
    r"(?:1[ .-])?(?:\(\d{3}\)[ .-]?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}",  # North America
    r"0[1-9](?:[ .-]?\d\d){4}",  # France
    r"[6-9]\d\d([ -])\d{3}\1\d{3}|[6-9]\d\d(?:[ -]\d\d){3}|[89]\d[ -]\d{3}[ -]\d\d[ -]\d\d",  # Spain
    r"(?:\(0[1-9]\d{1,4}\)|0[1-9]\d{1,4})[ /-]{1,3}"  # Germany, Great Britain
    r"(?:\d{3,4}[ -]\d{3,5}|\d\d(?: \d\d){2,3}|\d{4,8}(?:-\d{1,5})?|\d{3})",
    r"0[1-9]\d{8,10}",
]) + r")(?!\w|[.,/-]\d)")
ADDRESS = re.compile(r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)")
DATE = re.compile(r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![./-]?\d)")
SSN = re.compile(r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)")
DIGIT_GROUPS = re.compile(r"(?<!\d)(?<!\d\.)\d+(?:[ -]\d+)*")
GROUP = re.compile(r"\d+")
CARD_DIGITS = range(13, 20)
# How card numbers are printed when they are not in one piece.
CARD_LAYOUTS = [(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3)]
HAS_DATA = re.compile(r"\d|@")
HEXADECIMAL = frozenset("0123456789abcdef")


class Permutation:
    """Keyed permutations of range(size) for any size, without fixed points."""

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, size: int, step: int, half: int, bits: int) -> int:
        data = b"%d/%d/%d" % (size, step, half)
        digest = hashlib.blake2b(data, key=self.key, digest_size=(bits + 7) // 8).digest()
        return int.from_bytes(digest, "big") & ((1 << bits) - 1)

    def _feistel(self, value: int, size: int, forward: bool) -> int:
        """Walk a network over the next even number of bits until it is in range."""
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << bits) - 1
        while True:
            left, right = value >> bits, value & mask
            for step in range(ROUNDS) if forward else reversed(range(ROUNDS)):
                if forward:
                    left, right = right, left ^ self._mix(size, step, right, bits)
                else:
                    left, right = right ^ self._mix(size, step, left, bits), left
            value = left << bits | right
            if value < size:
                return value

    def __call__(self, value: int, size: int) -> int:
        """Shift by one in a keyed order: a permutation that changes every value."""
        if size < 2:
            return value
        return self._feistel((self._feistel(value, size, True) + 1) % size, size, False)


def luhn_digit(digits: str) -> str:
    """The check digit that card numbers end with."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d)
                for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _is_card(digits: str) -> bool:
    return len(digits) in CARD_DIGITS and luhn_digit(digits[:-1]) == digits[-1]


def _cards(text: str, printed: bool) -> Iterator[tuple[int, int]]:
    """Where card numbers stand among groups of digits; other numbers may be beside them.

    With ``printed`` only numbers in one piece or a usual layout count, else any
    groups with a right check digit, the longest first.
    """
    for run in DIGIT_GROUPS.finditer(text):
        if run.end() - run.start() < CARD_DIGITS[0]:
            continue
        groups, at = [g.span() for g in GROUP.finditer(text, *run.span())], 0
        while at < len(groups):
            if printed:
                sizes = tuple(b - a for a, b in groups[at:at + 5])
                counts = [1, *(len(layout) for layout in CARD_LAYOUTS if sizes[:len(layout)] == layout)]
            else:
                counts = range(min(CARD_DIGITS[-1], len(groups) - at), 0, -1)
            start = groups[at][0]
            abroad = text[max(0, start - 1):start] == "+"  # a phone number has up to 15 digits
            for count in counts:
                end = groups[at + count - 1][1]
                if end - start < (16 if abroad else 0):
                    continue
                if end - start < 2 * CARD_DIGITS[-1] and _is_card("".join(GROUP.findall(text, start, end))):
                    yield start, end
                    at += count
                    break
            else:
                at += 1


def _country(digits: str) -> str:
    return digits[:1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3]


def _phones_abroad(text: str) -> Iterator[tuple[int, int]]:
    """Numbers with a country code, up to the last group that the country's numbers can have."""
    at = 0
    while match := ABROAD.search(text, at):
        start = match.start() + (1 if match[0][0] == "+" else 2)
        groups, digits, ends = list(GROUP.finditer(text, start, match.end())), "", []
        for group in groups:
            # A 0 in brackets is dialled only within the country.
            if not (group[0] == "0" and text[group.start() - 1] == "(" and text[group.end():group.end() + 1] == ")"):
                digits += group[0]
            ends.append((len(digits), group.end()))
        code = _country(digits)
        least, most = COUNTRY_DIGITS.get(code, (7, 15 - len(code)))
        fitting = [end for count, end in ends if least <= count - len(code) <= most] or \
            [end for count, end in ends if 8 <= count <= 15]
        at = fitting[-1] if fitting else groups[0].end()
        if fitting:
            yield match.start(), at


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    for match in SECRET.finditer(text):
        digits, enough = len(re.findall("[0-9]", match[0])), 1 if len(match[0]) >= 32 or match[0].isupper() else 2
        if digits >= enough and re.search("[A-Za-z]", match[0]):
            yield match.span()


def _refill(template: str, symbols: str, kind: Callable[[str], bool]) -> str:
    """Put ``symbols`` in place of the characters of ``template`` that are of ``kind``."""
    rest = iter(symbols)
    return "".join(next(rest) if kind(c) else c for c in template)


def _digits(permute: Permutation, text: str, keep: int = 0) -> str:
    """Permute the digits of ``text`` after the first ``keep``; other characters stay."""
    digits = "".join(c for c in text if c.isdigit())
    rest = digits[keep:]
    return _refill(text, digits[:keep] + f"{permute(int(rest), 10 ** len(rest)):0{len(rest)}d}", str.isdigit)


def _number(permute: Permutation, text: str) -> str:
    digits = "".join(c for c in text if c.isdigit())
    body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1)):0{len(digits) - 1}d}"
    return _refill(text, body + luhn_digit(body), str.isdigit)


def _letters(permute: Permutation, text: str, hexadecimal: bool = False) -> str:
    """Permute letters among letters and digits among digits, or ``hexadecimal``
    digits among each other; case and marks stay."""
    upper = text != text.lower() and text == text.upper()
    return "".join(_piece(permute, text[at:at + PIECE], hexadecimal, upper) for at in range(0, len(text), PIECE))


def _piece(permute: Permutation, text: str, hexadecimal: bool, upper: bool) -> str:
    lower, rank, size = text.lower(), 0, 1
    radix = [16 if hexadecimal else 10 if c.isdigit() else 26 if c.isalpha() else 1 for c in lower]
    base = ["0123456789abcdef" if r == 16 else "0123456789" if r == 10 else "abcdefghijklmnopqrstuvwxyz"
            for r in radix]
    for c, r, alphabet in zip(lower, radix, base, strict=True):
        rank, size = rank * r + (alphabet.index(c) if r > 1 else 0), size * r
    rank, out = permute(rank, size), []
    for c, r, alphabet in zip(reversed(text), reversed(radix), reversed(base), strict=True):
        rank, digit = divmod(rank, r)
        new = alphabet[digit] if r > 1 else c
        out.append(new.upper() if upper or (c.isupper() and r == 26) else new)
    return "".join(reversed(out))


def _secret(permute: Permutation, text: str) -> str:
    """Hexadecimal keys stay hexadecimal.  Others never become so: they are permuted
    again until they are not, so that no two keys share a pseudonym."""
    if HEXADECIMAL.issuperset(text.lower()):
        return _letters(permute, text, hexadecimal=True)
    while True:
        text = _letters(permute, text)
        if not HEXADECIMAL.issuperset(text.lower()):
            return text


def _rest_97(text: str) -> int:
    """What the check digits of a bank account are made from; letters count from 10."""
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _account(permute: Permutation, text: str) -> str | None:
    """An international account number: country and check digits stay what they are."""
    plain = text.replace(" ", "")
    if _rest_97(plain[4:] + plain[:4]) != 1:
        return None
    own = _letters(permute, plain[4:])
    return _refill(text, f"{plain[:2]}{98 - _rest_97(f'{own}{plain[:2]}00'):02d}{own}", str.isalnum)


def _date(permute: Permutation, text: str) -> str | None:
    form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[5]}%Y"
    try:
        day = dt.datetime.strptime(text, form).date().toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    new = dt.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1))
    return new.strftime(form)


def _address(permute: Permutation, text: str) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))


def _email(permute: Permutation, text: str) -> str:
    name, _, domain = text.partition("@")
    return f"{_letters(permute, name)}@{domain}"


def _phone(permute: Permutation, text: str) -> str:
    """The digits after the country code, or after the 0 or 1 dialled before a
    national number, are permuted, so both ways to write a number stay linked."""
    digits = "".join(c for c in text if c.isdigit())
    if text[0] == "+" or digits[:2] == "00":
        dialled = 0 if text[0] == "+" else 2
        keep = dialled + len(_country(digits[dialled:])) + ("(0)" in text)
    else:
        keep = int(digits[0] == "0" or digits[0] == "1" and len(digits) == 11)
    return _digits(permute, text, keep)


RULES = {"email": _email, "account": _account, "secret": _secret, "phone": _phone, "ip": _address, "date": _date,
         "ssn": _digits, "number": _number}


def _matches(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (match.span() for match in pattern.finditer(text))


# Each kind is looked for in what the ones before it left.
FINDERS = [("email", _matches(EMAIL)), ("account", _matches(ACCOUNT)), ("secret", _secrets), ("ip", _matches(ADDRESS)),
           ("date", _matches(DATE)), ("ssn", _matches(SSN)), ("number", lambda text: _cards(text, True)),
           ("phone", _phones_abroad), ("phone", _matches(NATIONAL)),
           ("number", lambda text: _cards(text, False))]


class Pseudonyms:
    def __init__(self, key: bytes):
        self.permute = Permutation(hashlib.sha256(key).digest())
        self.of = lru_cache(maxsize=50_000)(self._of)

    def _of(self, kind: str, value: str) -> str | None:
        return RULES[kind](self.permute, value)

    def replace(self, text: str) -> tuple[str, int]:
        """(text with pseudonyms, how many values were replaced)."""
        left, found = text, []
        for kind, spans in FINDERS:
            new = [(start, end, name) for start, end in spans(left)
                   if (name := self.of(kind, text[start:end])) is not None]
            if new:
                # A line break ends every kind of value, so nothing reaches across.
                left = _put(left, [(start, end, "\n" * (end - start)) for start, end, _ in new])
                found += new
        return _put(text, sorted(found)), len(found)


def _put(text: str, parts: list[tuple[int, int, str]]) -> str:
    """Put new parts in place of those from start to end, which are in order."""
    out, at = [], 0
    for start, end, new in parts:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]])


def pseudonymize(df: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace personal data in the column ``text`` and add ``n_replaced`` (long).

    Covers e-mail addresses, phone numbers (international ones, and national ones as
    written in English, French, German and Spanish), IPv4 addresses, calendar dates, social
    security, card and international account numbers, and mixed keys or tokens of 20
    characters and more.  Values that fail
    their format's check stay, such as a 13th month or a wrong check digit.  A null
    text stays null with 0 replaced.  ``key`` is a secret: whoever has it can undo the pseudonyms.
    """
    @F.arrow_udf(f"`{text}` string, n_replaced long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = Pseudonyms(key)
        for texts in batches:
            done = [(None, 0) if t is None else names.replace(t) if HAS_DATA.search(t) else (t, 0)
                    for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()),
                                              pa.array([n for _, n in done], pa.int64())],
                                             [text, "n_replaced"])

    order = [c for c in df.columns if c.lower() != "n_replaced"]
    found = with_results(df, run(F.col(text)), [text, "n_replaced"])
    return found.select(*[F.col(f"`{c}`") for c in order], "n_replaced")
