"""Keyed, format-preserving pseudonymization of personally identifiable information (PII).

Candidates are found by regex, validated by the rules for their kind, and mapped by a Feistel
permutation (`feistel`) to another valid value with the same length and punctuation. Equal values
get equal pseudonyms across documents regardless of punctuation, and distinct values get distinct
ones. No lookup table or shuffle is needed; the key alone restores the originals.

| Kind | Validation | The pseudonym preserves |
|---|---|---|
| `card` | 13 to 19 digits that pass the Luhn check | a valid check digit |
| `account` | 13 to 19 digits that fail the Luhn check | an invalid check digit |
| `iban` | passes the mod-97 check | the country code and valid check digits |
| `ssn` | area, group and serial are in issuable ranges | issuable ranges |
| `phone` | 8 to 15 digits after a plus, or North American | the zone digit after the plus |
| `ipv4` | all four octets are at most 255 | each octet's digit count |
| `ipv6` | parses, with three or more groups and a digit | zeros and letter positions |
| `mac` | six pairs of hex digits, not all letters | letter and digit positions |
| `date` | a date from 1900 to 2099 in a `written_dates` layout | the layout and date range |
| `email` | has a dotted domain | the domain, and letter and digit positions |
| `secret` | 32 to 128 hex digits assigned to a token, key, secret or password | letter and digit positions |

Dates map consistently across fixed-width layouts. In variable-width layouts, such as
"5 May 1990" or "25/12/1990", they map consistently only within the layout.
"""

import logging
import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from ipaddress import IPv6Address

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from quoteloom.llm.batches import map_texts
from quoteloom.llm.feistel import Permutation
from quoteloom.llm.written_dates import DATE_PATTERN, parse_date, format_date

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.quoteloom.pseudonyms.secret"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PART_DOMAINS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_ALPHANUMERIC = (string.digits, string.ascii_lowercase)
_HEXADECIMAL = (string.digits, "abcdef")
_NONZERO_HEXADECIMAL = ("123456789", "abcdef")


def pseudonymize(docs_df: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in `text` and add its spans as `pii` (`kind`, `start`, `end`).

    Spans are zero-based code point offsets, valid for both the original and the new text. Each row
    is processed independently and in full, including duplicates. Texts that are null, empty or
    contain no valid PII are unchanged and have no spans. An existing `pii` column is replaced, and
    empty input returns no rows.
    """
    text, spans = _apply_permutation(Permutation(key))
    return docs_df.withColumns({"text": text, "pii": spans})


def pseudonymize_text(key: bytes) -> Column:
    """Return only the `text` column that `pseudonymize` would produce."""
    return _apply_permutation(Permutation(key))[0]


def restore_text(key: bytes) -> Column:
    """Restore a `text` column that was pseudonymized with this key."""
    return _apply_permutation(Permutation(key, inverse=True))[0]


def get_session_key(spark: SparkSession) -> bytes:
    """Return the key set under `SECRET_CONFIG_KEY` in the session config.

    If unset, log a warning and fall back to a published key, whose pseudonyms anyone can reverse.
    """
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
        key = "published key, not for real data"
    return key.encode()


def _apply_permutation(permutation: Permutation) -> tuple[Column, Column]:
    if not permutation.key:
        raise ValueError("the key must not be empty")

    def replace_pii_batch(texts: pa.Array) -> pa.Array:
        new_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN)
        ):
            new_texts[row_idx], spans[row_idx] = _replace_pii(
                texts[row_idx].as_py(), permutation
            )
        columns = pa.array(new_texts, pa.string()), pa.array(spans, _SPANS_ARROW_TYPE)
        return pa.StructArray.from_arrays(columns, ["text", "spans"])

    result = map_texts(replace_pii_batch, _RESULT_SCHEMA)
    return coalesce(result["text"], "text"), result["spans"]


def _replace_pii(text: str, permutation: Permutation) -> tuple[str, list[dict]]:
    parts, spans, last_end, position = [], [], 0, 0
    while match := _PII_CANDIDATE_PATTERN.search(text, position):
        kind = match.lastgroup
        start = match.start(kind)
        try:
            pseudonym = _PII_FORMATS[kind][1](match[kind], permutation)
        except ValueError:
            position = match.start() + 1
            continue
        if kind == "card" and _luhn_remainder(_extract_digits(pseudonym)):
            kind = "account"
        parts += [text[last_end:start], pseudonym]
        last_end = position = start + len(pseudonym)
        spans.append({"kind": kind, "start": start, "end": position})
    return "".join([*parts, text[last_end:]]), spans


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_preserving_format(
    value: str, replacements: Iterable[str], pattern: str = "[0-9]"
) -> str:
    """Replace each `pattern` match in `value` with the next replacement, preserving punctuation."""
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: next(replacement_iter), value)


def _permute_characters(
    value: str, alphabets: tuple[str, ...], permutation: Permutation, tweak: str
) -> str:
    """Permute each character found in `alphabets` within its own alphabet, preserving case."""
    lowered = _lowercase_reversibly(value)
    domains = [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in lowered
    ]
    format_mask = "".join(domain[0] for domain in domains)
    permuted = permutation.choices(lowered, domains, f"{tweak}:{format_mask}")
    aligned_chars = zip(value, lowered, permuted)
    return "".join(
        new if old == lower else new.upper() for old, lower, new in aligned_chars
    )


def _lowercase_reversibly(value: str) -> str:
    """Lowercase `value`, except for the few letters whose case mapping does not round-trip."""
    return "".join(
        char.lower() if char.lower().upper() == char else char for char in value
    )


def _luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _permute_card_number(value: str, permutation: Permutation) -> str:
    digits = _extract_digits(value)
    payload = _permute_characters(digits[:-1], _ALPHANUMERIC, permutation, "card")
    check_digit = (_luhn_remainder(digits) - _luhn_remainder(payload + "0")) % 10
    return _replace_preserving_format(value, f"{payload}{check_digit}")


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _permute_iban(value: str, permutation: Permutation) -> str:
    compact = value.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(compact) < 15:
        raise ValueError("too short for a bank account")
    if check_digits != _compute_iban_check_digits(country, account):
        # The last group may be an unrelated word or number after the IBAN, so retry without it.
        return _permute_iban(value.rpartition(" ")[0], permutation)
    account = _permute_characters(
        account, _ALPHANUMERIC, permutation, f"iban:{country}"
    )
    return _replace_preserving_format(
        value, country + _compute_iban_check_digits(country, account) + account, "[^ ]"
    )


def _permute_ssn(value: str, permutation: Permutation) -> str:
    parts = [int(part) for part in value.split("-")]
    return "{:03}-{:02}-{:04}".format(
        *permutation.choices(parts, _SSN_PART_DOMAINS, "ssn")
    )


def _permute_phone(value: str, permutation: Permutation) -> str:
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        raise ValueError("not the length of a telephone number")
    zone = digits[0] if value[0] == "+" or len(digits) > 10 else ""
    number = _permute_characters(
        digits[len(zone) :], _ALPHANUMERIC, permutation, f"phone:{zone or 1}"
    )
    return _replace_preserving_format(value, zone + number)


def _permute_ipv4(value: str, permutation: Permutation) -> str:
    octets = value.split(".")
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    tweak = f"ipv4:{[len(octet) for octet in octets]}"
    return ".".join(
        map(str, permutation.choices(list(map(int, octets)), domains, tweak))
    )


def _permute_ipv6(value: str, permutation: Permutation) -> str:
    """Permute only nonzero digits, so compressed and expanded forms map to the same address."""
    if not _extract_digits(value):
        raise ValueError("more likely a name in program text")
    hex_digits = re.sub("[0:]", "", value)
    tweak = f"ipv6:{re.sub('[^0:]', '1', IPv6Address(value).exploded)}"
    return _replace_preserving_format(
        value,
        _permute_characters(hex_digits, _NONZERO_HEXADECIMAL, permutation, tweak),
        "[^0:]",
    )


def _permute_mac(value: str, permutation: Permutation) -> str:
    if not _extract_digits(value):
        raise ValueError("a placeholder or the broadcast address")
    hex_digits = re.sub("[:-]", "", value)
    return _replace_preserving_format(
        value,
        _permute_characters(hex_digits, _HEXADECIMAL, permutation, "mac"),
        "[^:-]",
    )


def _permute_date(value: str, permutation: Permutation) -> str:
    """Cycle-walk to the next date that has the same length and round-trips in this layout."""
    day, layout = parse_date(value)
    while True:
        day = date.fromordinal(
            *permutation.choices([day.toordinal()], [_DATE_ORDINALS], "date")
        )
        pseudonym = format_date(day, layout)
        if len(pseudonym) == len(value) and parse_date(pseudonym) == (day, layout):
            return pseudonym


def _permute_email(value: str, permutation: Permutation) -> str:
    local_part, _, domain = value.partition("@")
    tweak = f"email:{domain.lower()}"
    script_alphabets = tuple(
        {
            _get_script_alphabet(char)
            for char in _lowercase_reversibly(local_part)
            if not char.isascii()
        }
    )
    return f"{_permute_characters(local_part, _ALPHANUMERIC + script_alphabets, permutation, tweak)}@{domain}"


def _get_script_alphabet(letter: str) -> str:
    """Return the letters in the same 128-code-point block and case class (lowercase or caseless)."""
    block_start = ord(letter) & ~127
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 128))
        if char.isalpha()
        and char.upper().lower() == char
        and (char.upper() == char) == (letter.upper() == letter)
    )


def _permute_secret(value: str, permutation: Permutation) -> str:
    return _permute_characters(value, _HEXADECIMAL, permutation, "secret")


# Thai, Lao, Chinese, Japanese and Korean, where words can adjoin a PII value without a separator.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u2e80-\ud7ff"
_WORD_CHAR_PATTERN = rf"[^\W_{_UNSPACED_SCRIPT_RANGES}]"
_WORD_END_PATTERN = f"(?!{_WORD_CHAR_PATTERN})"
_HEX_DIGIT_PATTERN = "[0-9a-fA-F]"

# Maps each PII kind to its regex and a function that returns a pseudonym or raises ValueError.
# Earlier patterns take precedence at a given position. All quantifiers are bounded, so the search
# is linear in the text length.
_PII_FORMATS: dict[str, tuple[str, Callable[[str, Permutation], str]]] = {
    "email": (
        r"(?=\w[\w.%+-]{0,63}@)"
        rf"(?P<email>(?:(?:{_WORD_CHAR_PATTERN}|[_.%+-]){{1,64}}|[\w.%+-]{{0,63}}[{_UNSPACED_SCRIPT_RANGES}])"
        r"@(?:[\w-]{1,63}\.){1,8}(?:[a-zA-Z]{2,24}|[^\W\d_]{2,24}))",
        _permute_email,
    ),
    "secret": (
        r"(?i:[a-z0-9]{0,32}?(?:token|key|secret|password))[\"']? ?[=:] ?[\"']?"
        rf"(?P<secret>{_HEX_DIGIT_PATTERN}{{32,128}}){_WORD_END_PATTERN}",
        _permute_secret,
    ),
    "iban": (
        r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"
        + _WORD_END_PATTERN,
        _permute_iban,
    ),
    "ipv4": (
        r"(?<![0-9]\.)(?P<ipv4>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.[0-9])"
        + _WORD_END_PATTERN,
        _permute_ipv4,
    ),
    "mac": (
        rf"(?P<mac>{_HEX_DIGIT_PATTERN}{{2}}(?:[:-]{_HEX_DIGIT_PATTERN}{{2}}){{5}})(?!:{_HEX_DIGIT_PATTERN}){_WORD_END_PATTERN}",
        _permute_mac,
    ),
    "ipv6": (
        rf"(?P<ipv6>{_HEX_DIGIT_PATTERN}{{1,4}}(?:::?{_HEX_DIGIT_PATTERN}{{1,4}}){{2,7}})(?!\.[0-9]){_WORD_END_PATTERN}",
        _permute_ipv6,
    ),
    "date": (f"(?P<date>{DATE_PATTERN})(?![0-9])", _permute_date),
    "ssn": (r"(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})" + _WORD_END_PATTERN, _permute_ssn),
    "card": (
        r"(?<![0-9]\.)(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})" + _WORD_END_PATTERN,
        _permute_card_number,
    ),
    "phone": (
        r"(?P<phone>(?:\+1[ .-]?|1[.-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[0-9](?![.-][0-9]))"
        rf"(?:{_WORD_END_PATTERN}|(?=x[0-9]))",
        _permute_phone,
    ),
}
_PII_CANDIDATE_PATTERN = re.compile(
    f"(?<!{_WORD_CHAR_PATTERN})(?:{'|'.join(spec[0] for spec in _PII_FORMATS.values())})"
)
_PII_PREFILTER_PATTERN = "[0-9@]|[a-fA-F]{32}"
