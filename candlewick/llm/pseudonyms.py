"""Replace personal data by pseudonyms of the same format.

Each value found is checked (card numbers by their check digit, addresses by their range,
dates by the calendar), read as a number and permuted with a key among all values of its
format, by a Feistel network. Equal values get equal pseudonyms in all documents, so records
stay linked, and who has the key can reverse them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from hashlib import blake2b
from ipaddress import IPv6Address
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 5
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 73_049  # to 2099-12-31


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """``value`` under a keyed permutation of range(size); with ``back``, its inverse."""
    if size < 2:
        return value
    width = isqrt(size - 1) + 1
    height = -(-size // width)

    def mix(half: int, turn: int) -> int:
        data = f"{kind}:{size}:{turn}:{half}".encode()
        wide = blake2b(data, key=key, digest_size=64).digest()
        return int.from_bytes(wide * (size.bit_length() // 512 + 1))

    while True:
        high, low = divmod(value, width)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                low = (low - mix(high, 2 * turn + 1)) % width
                high = (high - mix(low, 2 * turn)) % height
            else:
                high = (high + mix(low, 2 * turn)) % height
                low = (low + mix(high, 2 * turn + 1)) % width
        value = high * width + low
        if value < size:  # else go on along the cycle, which comes back into the range
            return value


_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# Letters with accents and the like, in Unicode order.
_ACCENTED = ("ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")


def _characters(text: str, key: bytes, kind: str, back: bool, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """Permute letters and digits among texts of the same pattern; other characters stay."""
    own = [next((a for a in alphabets if c in a), None) for c in text]
    value = 0
    for c, a in zip(text, own):
        if a:
            value = value * len(a) + a.index(c)
    value, result = permuted(value, prod(len(a) for a in own if a), key, kind, back), []
    for c, a in zip(reversed(text), reversed(own)):
        if a:
            value, k = divmod(value, len(a))
            c = a[k]
        result.append(c)
    return "".join(reversed(result))


def check_digit(digits: str) -> str:
    """The Luhn check digit that follows ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = digits[0] + _characters(digits[1:-1], key, "card", back)
    new = iter(body + check_digit(body))
    return re.sub(r"\d", lambda _: next(new), text)


def _card_end(text: str, low: int, high: int) -> int | None:
    """Where the card number ends that begins at ``low``, a border of digit groups; None if none does.

    Next to other numbers, only groups of four or more digits make up a card number."""
    after_number = re.search("[0-9][ -]?$", text[max(low - 2, 0) : low])
    if after_number and re.search("[ -]", text[low : low + 4]):
        return None
    ends = []
    for end in range(low + 13, high + 1):
        if not re.match(r"[0-9](?![0-9])", text[end - 1 : end + 1]):
            continue
        sizes = [len(group) for group in re.split("[ -]", text[low:end])]
        alone = not re.match("[ -]?[0-9]", text[end : end + 2]) and not after_number
        if sum(sizes) >= 13 and (min(sizes) >= 4 or alone and max(sizes) < 13) and _card(text[low:end], b"", False):
            ends.append((abs(sum(sizes) - 16), end))
    return min(ends)[1] if ends else None


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(str(p) != t for p, t in zip(parts, text.split("."))):
        return None
    return ".".join(map(str, permuted(int.from_bytes(parts), 1 << 32, key, "address", back).to_bytes(4)))


def _day(text: str, key: bytes, back: bool) -> str | None:
    """Dates with the year first, or with the day or the month first, as far as the numbers tell."""
    numbers = re.findall(r"\d+", text)
    for order in ("ymd",) if len(numbers[0]) == 4 else ("dmy", "mdy"):
        try:
            day = date(*(int(numbers[order.index(c)]) for c in "ymd")).toordinal() - _FIRST_DAY
            break
        except ValueError:
            continue
    else:
        return None
    if not 0 <= day < _DAYS:
        return None
    while True:
        day = permuted(day, _DAYS, key, "date", back)
        new = date.fromordinal(_FIRST_DAY + day)
        if order != "mdy" or new.day > 12:  # else it would read as day and month
            break
    values = {"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
    parts = iter(order)
    return re.sub(r"\d+", lambda _: values[next(parts)], text)


def _security_number(text: str, key: bytes, back: bool) -> str | None:
    area, group, serial = text.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    size = 99 * 9999
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    value, serial = divmod(permuted(value, len(areas) * size, key, "security", back), 9999)
    return f"{areas[value // 99]:03}-{value % 99 + 1:02}-{serial + 1:04}"


def _hexadecimal(text: str, key: bytes, back: bool) -> str:
    """Permute among texts of the same length and case: lower, upper or mixed."""

    def alphabet(value: str) -> str:
        upper, lower = re.search("[A-F]", value), re.search("[a-f]", value)
        return "0123456789" + ("abcdef" if lower or not upper else "") + ("ABCDEF" if upper else "")

    own = alphabet(text)
    while True:
        text = _characters(text, key, "hex", back, (own,))
        if alphabet(text) == own:  # else go on along the cycle, which comes back to this case
            return text


def _national(text: str, key: bytes, back: bool) -> str | None:
    """A telephone number with a leading zero, which stays."""
    if not 9 <= len(re.sub(r"\D", "", text)) <= 12:
        return None
    return text[0] + _characters(text[1:], key, "phone", back)


def _account(text: str, key: bytes, back: bool) -> str | None:
    """An international bank account number: the country stays, and the check digits follow."""
    plain = text.replace(" ", "")

    def rest(country: str, check: str, body: str) -> int:
        return int("".join(str(int(c, 36)) for c in body + country + check)) % 97

    if not 15 <= len(plain) <= 34 or rest(plain[:2], plain[2:4], plain[4:]) != 1 or not 2 <= int(plain[2:4]) <= 98:
        return None
    body = _characters(plain[4:], key, "account", back)
    new = iter(f"{plain[:2]}{98 - rest(plain[:2], '00', body):02}{body}")
    return re.sub("[^ ]", lambda _: next(new), text)


def _long_address(text: str, key: bytes, back: bool) -> str | None:
    """An IPv6 address; very short ones, which program code may hold too, stay."""
    try:
        IPv6Address(text)
    except ValueError:
        return None
    digits = text.replace(":", "")
    if len(digits) < 8:
        return None
    new = iter(_hexadecimal(digits, key, back))
    return re.sub("[^:]", lambda _: next(new), text)


def _plain(kind: str, alphabets: tuple[str, ...] = _ALPHABETS) -> Callable[[str, bytes, bool], str]:
    return lambda text, key, back: _characters(text, key, kind, back, alphabets)


#: What each kind looks like. Only the group named as the kind is replaced.
FORMATS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "email": (
        r"(?u:(?<![\w.+-])(?P<email>[\w.+-]{1,254}@[\w-]{1,63})(?=\.[\w-]))",
        _plain("email", (*_ALPHABETS, *_ACCENTED)),
    ),
    "account": (r"(?<!\w)(?P<account>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)", _account),
    "ipv6": (r"(?<![\w:])(?P<ipv6>(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4})(?![\w:])", _long_address),
    "address": (r"(?<![\d.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)", _address),
    "date": (r"(?<![\d/.-])(?P<date>\d{4}(?:-\d\d-|/\d\d/|\.\d\d\.)\d\d|\d\d[/.]\d\d[/.]\d{4})(?![/-]?\d)", _day),
    "security": (r"(?<![\d-])(?P<security>\d{3}-\d\d-\d{4})(?!-?\d)", _security_number),
    "phone": (r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?P<phone>(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!-?\d)", _plain("phone")),
    "international": (
        r"(?<!\w)\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"
        r"(?P<international>\(?\d(?:[ .()/-]{0,2}\d){6,11})(?!\d)",
        _plain("phone"),
    ),
    "national": (r"(?<![\w.,/+-])(?P<national>0\d{1,4}(?:[ /-]\d{2,8}){1,4})(?![\w/-]|[.,]\d)", _national),
    "card": (r"(?<!\d)(?P<card>\d(?:[ -]?\d){12,18})", _card),
    "access": (r"(?<!\w)(?:AKIA)(?P<access>[0-9A-Z]{16})(?!\w)", _plain("access", _ALPHABETS[::2])),
    "hex": (r"(?i:password|token|secret|key)\s?[=:]\s?\"?(?P<hex>[0-9a-fA-F]{16,64})(?!\w)", _hexadecimal),
    # Other secrets have a digit or sign in them, so that words of a sentence stay.
    "secret": (
        r"(?i:password|passwd|pwd|token|secret|key)\s?[=:]\s?[\"']?(?P<secret>(?=[^\s\"']{0,63}[0-9])[^\s\"']{6,64})(?![^\s\"'])",
        _plain("secret"),
    ),
}
_ANY = re.compile("|".join(pattern for pattern, _ in FORMATS.values()), re.ASCII)
_HINT = re.compile(r"[0-9@]")


def replaced(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """``text`` with all personal data permuted (or, with ``back``, restored), and the kinds found."""
    if not _HINT.search(text):
        return text, []
    at, start, parts, kinds = 0, 0, [], []
    while match := _ANY.search(text, start):
        kind, start = match.lastgroup, match.end()
        low, high = match.span(kind)
        if kind == "card":
            high = _card_end(text, low, high)
            start = high or re.compile("[0-9]+").match(text, low).end()
        new = high and FORMATS[kind][1](text[low:high], key, back)
        if new is not None:
            parts += [text[at:low], new]
            at = high
            kinds.append(kind)
    return "".join([*parts, text[at:]]), kinds


def pseudonymised(documents: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with pseudonyms, and found: the kinds of values replaced, in text order.

    Values that fail their check stay as they are. Null texts stay null; repeated rows are
    changed alike. The ``key`` (1 to 64 bytes) must be kept secret.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(None, []) if t is None else replaced(t, key) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([t for t, _ in pairs], pa.string()), pa.array([k for _, k in pairs], pa.list_(pa.string()))],
                ["doc_id", "text", "found"],
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, text string, found array<string>")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes = b"example key, replace in production") -> DataFrame:
    """Every document with pseudonyms for its personal data."""
    return pseudonymised(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
