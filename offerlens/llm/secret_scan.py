"""Finding and redacting credentials in three steps, each dearer and rarer than the one before.

One Aho-Corasick automaton looks for the keywords of all rules in a single pass. A rule's regular
expression is tried only where one of its keywords begins. A match of a format that embeds a
checksum must then have the right one.
"""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.batches import make_text_udf
from offerlens.llm.texts import sanitize_text

BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase

# The alphabet and the checksum generator of Bech32, as BIP 173 defines them.
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# The automaton reads letters in lower case and every hexadecimal digit as 0. That gives even a
# bare run of digits a keyword.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(b) in string.hexdigits else b for b in bytes(range(256)).lower()
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def has_crc32_suffix(token: str) -> bool:
    """Whether the last six characters are the CRC-32, in base 62, of the rest after the prefix."""
    body = token.partition("_")[2][:-6]
    suffix = token[-6:]
    stated = sum(
        BASE62_ALPHABET.index(digit) * 62**place
        for place, digit in enumerate(reversed(suffix))
    )
    return stated == zlib.crc32(body.encode())


def has_bech32_checksum(key: str) -> bool:
    """Whether a key of the form prefix, "1", data ends in its Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    high, low = zip(*(divmod(ord(character), 32) for character in prefix))
    state = 1
    for value in (*high, 0, *low, *map(BECH32_ALPHABET.index, data)):
        overflow, state = divmod(state << 5 | value, 1 << 30)
        for bit, term in enumerate(BECH32_GENERATOR):
            state ^= term * (overflow >> bit & 1)
    return state == 1


def has_luhn_digit(number: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    doubled = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + doubled) % 10 == 0


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret. Every match of `pattern` that matters begins with one of `keywords`.

    The secret is the pattern's group "secret", or else the whole match. It counts if it has
    `min_length` characters and passes `checksum`.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


# Secrets that are known by their surroundings or their shape alone.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

# Published formats of tokens, keys and payment cards.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        checksum=has_crc32_suffix,
    ),
    SecretRule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", checksum=has_crc32_suffix),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32_ALPHABET.upper()}]{{58}}\b",
        checksum=has_bech32_checksum,
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"\b(?<!\d\.)(3[47]\d{13}|(4\d|5[1-5]|6[05])\d\d([ -]?)\d{4}\3\d{4}\3\d{4})\b",
        checksum=has_luhn_digit,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:[^-]++|-(?!----))*+-----END \1-----",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


class SecretSpan(NamedTuple):
    """A secret's place in code points, without its end."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Some rules, compiled for use within a task."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = tuple(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        users = defaultdict(list)
        for number, rule in enumerate(rules):
            for keyword in set(map(_normalize_text, rule.keywords)):
                users[keyword].append(number)
        if not users:
            raise ValueError("A scan needs at least one rule with a keyword")
        self._automaton = ahocorasick.Automaton()
        for keyword, numbers in users.items():
            self._automaton.add_word(keyword, (len(keyword), numbers))
        self._automaton.make_automaton()

    def find(self, text: str, whole_matches: bool = False) -> list[SecretSpan]:
        """The secrets by start, then in the order of the rules.

        The matches of one rule are leftmost and do not overlap, whether or not they then count.
        With `whole_matches`, a span covers all that its rule matched, such as the name of a key.
        """
        free_from = [0] * len(self._rules)
        found = []
        for last, (length, numbers) in self._automaton.iter(_normalize_text(text)):
            start = last + 1 - length
            for number in numbers:
                rule = self._rules[number]
                pattern = self._patterns[number]
                if start < free_from[number] or not (
                    match := pattern.match(text, start)
                ):
                    continue
                free_from[number] = match.end()
                begin, end = match.span(pattern.groupindex.get("secret", 0))
                if end - begin >= rule.min_length:
                    if rule.checksum is None or rule.checksum(text[begin:end]):
                        begin, end = match.span() if whole_matches else (begin, end)
                        found.append((begin, number, end))
        return [
            SecretSpan(self._rules[number].kind, begin, end)
            for begin, number, end in sorted(found)
        ]

    def redact(self, text: str, placeholder: str) -> str:
        """The text with one `placeholder` for each secret, or group of overlapping secrets."""
        parts, done = [], 0
        for span in self.find(text):
            if span.start >= done:
                parts += [text[done : span.start], placeholder]
            done = max(done, span.end)
        return "".join([*parts, text[done:]])


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, whole_matches: bool = False
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end), in place of any column of that name.

    Whole texts are scanned, in time linear in their length and without a shuffle. A null or empty
    text has an empty array. Secrets of different kinds may overlap, and those that start together
    come in the order of the rules. Repeated rows stay, and no rows give no rows.

    A span is the secret itself or, with `whole_matches`, the whole assignment that holds it.
    """

    def scan(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(rules)
        return pa.array(
            [scanner.find(text, whole_matches) for text in texts.to_pylist()],
            _SPANS_TYPE,
        )

    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets", make_text_udf(docs.sparkSession, scan, spans)(sanitize_text())
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace what `find_secrets` finds in `text`. All else stays as it is, null texts included.

    Where a text changes, its `length_column`, if one is named, gets the new number of code points.
    """

    def changed_texts(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(rules)
        pairs = (
            (text, scanner.redact(text, placeholder)) for text in texts.to_pylist()
        )
        return pa.array(
            [new if new != old else None for old, new in pairs], pa.string()
        )

    changed = make_text_udf(docs.sparkSession, changed_texts, "string")(sanitize_text())
    updates = {"text": changed} | (
        {length_column: F.length(changed)} if length_column else {}
    )
    return docs.withColumns(
        {name: F.coalesce(value, name) for name, value in updates.items()}
    )


def _normalize_text(text: str) -> str:
    """Reduce a text to the automaton's alphabet, keeping one character per code point."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
