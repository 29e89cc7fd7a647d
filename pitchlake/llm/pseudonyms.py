"""Replace personal data and secrets in texts by pseudonyms of the same format.

A value is found by its pattern and validated: card and bank account numbers by their
check digits, social-security, phone and IP numbers by their ranges, dates by the
calendar; passwords and keys are found by the name before them. Each character or group
of digits that may vary is a digit of one large number, and a keyed
Feistel network permutes that number among all values of the same format. So a card
number stays a valid card number and an address an address, equal values get equal
pseudonyms in all documents, and two different values never share one. No value keeps
itself. Without the key the original cannot be worked out.

The network is cycle-walked: a result outside the format's range, or one that fails the
validation, is permuted again.

Defined results: a null text stays null and an empty one empty; lengths do not change;
repeated rows change alike; an empty table gives no rows; all other columns stay.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import re
import secrets
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchlake.llm.tables import documents, slices

KEY_SETTING = "spark.pitchlake.pseudonymKey"

_ROUNDS = 8
_HEX = "0123456789abcdef"
# Numbers from 0 to 255 by their length as text.
_OCTETS = {n: [str(x) for x in range(256) if len(str(x)) == n] for n in (1, 2, 3)}
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099

# Countries by the length of their bank account numbers.
_IBAN_LANDS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}

# After a secret's name the whole value counts. 'pass', 'key' and 'token' alone also name
# sort keys, words and counts, so there a value must be long or mix letters and digits.
PATTERN = re.compile(
    r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}\b))
    | (?P<cloud_key>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)
    | (?i:passw(?:or)?d|passphrase|pwd|secret|credential|(?:access|api|auth|client|encryption|master|private|secret|session|signing)[ _-]?(?:key|token))[sS]?
      \\?["']?[ \t]*[=:]{1,3}>?(?:[ \t]*|\s(?=[A-Za-z0-9+/_-]{12}))(?!["']?(?:AKIA|ASIA)[A-Z0-9]{16}\b)
      (?P<secret>"(?:\\.|[^"\\\n])+"|'(?:\\.|[^'\\\n])+'|[+(]?\d[\d().-]*(?:[ ][\d().-]+)+(?![^\s"'])|(?:\\?["'])?[^\s"']+)
    | (?i:pass|key|token)[sS]?\\?["']?\s*[=:]\s?\\?["']?(?!(?:AKIA|ASIA)[A-Z0-9]{16}\b|[\w.%+-]+@)
      (?P<generated>[A-Za-z0-9+/_-]{12,}|(?=[A-Za-z+/_-]*\d)(?=[\d+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{6,})
    | (?P<iban>\b(?:IBAN_FORMS)(?!\w))
    | (?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))
    | (?P<date>(?<![\w-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\w-]))
    | (?P<social>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    | (?P<phone>(?<![\w.])(?:\+?1[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+1[ .-]?\d{10}(?!\w))
    | (?P<foreign_phone>(?<!\w)\+[2-9]\d{0,2}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w))
    | (?P<card>(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w))
    """.replace("IBAN_FORMS", "|".join(rf"(?:{lands})\d\d(?:[ ]?[A-Z0-9]){{{length - 4}}}" for length, lands in _IBAN_LANDS.items())),
    re.VERBOSE,
)
_WORTH_A_LOOK = re.compile(r"[0-9@=:]")


class Permutation:
    """A keyed permutation of the numbers below any size, without fixed points."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def _walk(self, value: int, size: int, kind: str, rounds: Sequence[int]) -> int:
        half = max(1, (size.bit_length() + 1) // 2)
        low, width = (1 << half) - 1, half // 8 + 1
        label = f"{kind}:{size}:".encode()
        while True:
            left, right = value >> half, value & low
            if rounds[0]:  # backwards
                left, right = right, left
            for n in rounds:
                data = label + bytes([n]) + right.to_bytes(width, "big")
                digest = hashlib.blake2b(data, key=self.key, digest_size=min(64, width)).digest()
                left, right = right, left ^ (int.from_bytes(digest, "big") & low)
            if rounds[0]:
                left, right = right, left
            value = left << half | right
            if value < size:
                return value

    def next(self, value: int, size: int, kind: str) -> int:
        """The number after ``value`` on a secret cycle through all numbers below ``size``."""
        place = self._walk(value, size, kind, range(_ROUNDS))
        return self._walk((place + 1) % size, size, kind, range(_ROUNDS - 1, -1, -1))


def has_check_digit(digits: str) -> bool:
    """Luhn's check of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_check_digits(iban: str) -> str:
    """The two digits after the country that make a bank account number valid."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in iban[4:] + iban[:2] + '00')) % 97:02}"


@functools.lru_cache(maxsize=10_000)
def alphabet(character: str) -> str:
    """The letters or digits of the same kind and script that may take a character's place."""
    start, kind = ord(character) & ~63, unicodedata.category(character)
    return "".join(c for c in map(chr, range(start, start + 64)) if unicodedata.category(c) == kind)


def _phone_number(digits: str) -> bool:
    return digits[-10] >= "2" and digits[-7] >= "2"


def _social_number(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def read_date(text: str) -> tuple[int, str, list[int], list[bool]] | None:
    """A date's day number and form: the order of its parts, their widths, and which of them are padded.

    The day comes before the month unless only the other order gives a date. Padding
    tells forms apart only where some part has a single digit.
    """
    parts = re.split("[-/.]", text)
    widths = [len(part) for part in parts]
    padded = [part[0] == "0" for part in parts] if 1 in widths else []
    for order in ("ymd",) if widths[0] == 4 else ("dmy", "mdy"):
        numbers = dict(zip(order, map(int, parts)))
        try:
            day = datetime.date(numbers["y"], numbers["m"], numbers["d"]).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        return (day, order, widths, padded) if 0 <= day < _DAYS else None
    return None


class Pseudonyms:
    """Pseudonyms of the values found in texts, under one key."""

    def __init__(self, key: str):
        self.permutation = Permutation(key)
        self.of = functools.lru_cache(maxsize=50_000)(self._of)

    def rewrite(self, parts: list[str], alphabets: list[Sequence[str]], kind: str, valid: Callable[[str], bool]) -> list[str]:
        """Permute the parts among all that their alphabets allow and ``valid`` accepts."""
        value, size = 0, 1
        for part, alphabet in zip(parts, alphabets):
            value, size = value * len(alphabet) + alphabet.index(part), size * len(alphabet)
        while size > 1:
            value = rest = self.permutation.next(value, size, kind)
            parts = []
            for alphabet in reversed(alphabets):
                rest, at = divmod(rest, len(alphabet))
                parts.append(alphabet[at])
            parts.reverse()
            if valid("".join(parts)):
                break
        return parts

    def _characters(self, value: str, kind: str, valid: Callable[[str], bool] = lambda _: True, fixed: int = 0) -> str:
        """Permute letters and digits within their kind after the first ``fixed`` ones; the rest stays."""
        at = [n for n, c in enumerate(value) if c.isalnum()][fixed:]
        chars, head = list(value), "".join(c for c in value if c.isalnum())[:fixed]
        is_hex = all(value[n] in _HEX for n in at) and len(at) >= 16 and kind == "secret"
        # Long values are permuted in parts, which bounds the numbers' size.
        for start in range(0, len(at), 64):
            part = at[start : start + 64]
            alphabets = [_HEX if is_hex else alphabet(value[n]) for n in part]
            new = self.rewrite([value[n] for n in part], alphabets, f"{kind}{start}", lambda text: valid(head + text))
            for n, c in zip(part, new):
                chars[n] = c
        return "".join(chars)

    def _of(self, kind: str, value: str) -> str:
        digits = "".join(c for c in value if c.isdigit())
        if kind == "ip":
            octets = value.split(".")
            if any(o not in _OCTETS[len(o)] for o in octets):
                return value
            return ".".join(self.rewrite(octets, [_OCTETS[len(o)] for o in octets], kind, lambda _: True))
        if kind == "date":
            return self._date(value)
        if kind == "card":
            # The last digit follows from the others.
            return self._characters(value, kind, has_check_digit, fixed=1) if has_check_digit(digits) else value
        if kind == "iban":
            plain = value.replace(" ", "")
            if plain[2:4] != iban_check_digits(plain):
                return value[0] + self.replace(value[1:])  # other numbers may be in it
            new = self._characters(value, kind, fixed=4)
            return new[:2] + iban_check_digits(new.replace(" ", "")) + new[4:]
        if kind == "social":
            return self._characters(value, kind, _social_number) if _social_number(digits) else value
        if kind == "phone":
            # A number in parentheses or after a plus sign is private even if no such area exists.
            real = _phone_number(digits)
            same = lambda text: _phone_number(text) == real
            return self._characters(value, kind, same, fixed=len(digits) - 10) if real or value[0] in "+(" else value
        if kind == "foreign_phone":
            return self._characters(value, kind, fixed=2) if 8 <= len(digits) <= 15 else value
        return self._characters(value, kind, fixed=4 if kind == "cloud_key" else 0)

    def _date(self, value: str) -> str:
        if not (found := read_date(value)):
            return value
        day, order, widths, _ = found
        mark = value[widths[0]]
        while True:
            day = self.permutation.next(day, _DAYS, "date")
            date = datetime.date.fromordinal(_FIRST_DAY + day)
            numbers = {"d": date.day, "m": date.month, "y": date.year}
            new = mark.join(f"{numbers[part]:0{width}}" for part, width in zip(order, widths))
            # Only dates of the same form take each other's place, so no two share a pseudonym.
            if read_date(new)[1:] == found[1:]:
                return new

    def replace(self, text: str | None) -> str | None:
        """The text with every value that is found and valid replaced."""
        if not text or not _WORTH_A_LOOK.search(text):
            return text

        def new(match: re.Match) -> str:
            # A secret's name before it stays.
            kind = match.lastgroup
            return text[match.start() : match.start(kind)] + self.of("secret" if kind == "generated" else kind, match[kind])

        return PATTERN.sub(new, text)


@functools.lru_cache(maxsize=1)
def pseudonyms(key: str) -> Pseudonyms:
    return Pseudonyms(key)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key in the session's settings; without one, a new key that links values within this run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all columns and rows stay."""

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pseudonyms(key)
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array(map(names.replace, batch.column(at).to_pylist()), batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(replace, docs.schema)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table with personal data and secrets replaced."""
    return pseudonymise(documents(spark, tables_dir), pseudonym_key(spark))
