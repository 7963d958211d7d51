"""Detection, validation and format-preserving pseudonymisation of personal identifiers (PII).

Each format's function returns the pseudonym for a match, or None if the match fails validation.
The permutation ignores separators and case, so formatting variants of a value remain linkable.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from meterflow.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
MONTHS = (
    "January February March April May June July August September October November December"
).split()
MONTH_NAME_PATTERN = "|".join(f"{month[:3]}(?:{month[3:]})?" for month in MONTHS)
# Valid area, group and serial numbers for a US social security number.
SSN_PARTS = [
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10000),
]
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


class IdentifierFormat(NamedTuple):
    pattern: str
    pseudonym: Callable[[str, Permutation], str | None]


def _replace_zero_padded(template: str, pattern: str, values: Iterable[object]) -> str:
    """Replace each match of ``pattern`` with the next value, zero-padded to the match's width."""
    values = iter(values)
    return re.sub(
        pattern, lambda match: str(next(values)).zfill(len(match[0])), template
    )


def _permute_digits(digits: str, permutation: Permutation, tweak: str) -> str:
    return str(permutation.of_number(int(digits), 10 ** len(digits), tweak)).zfill(
        len(digits)
    )


def _get_alphabet(sign: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block as ``sign``."""
    if sign.isascii():
        return string.digits if sign.isdigit() else string.ascii_lowercase
    block_start = ord(sign) & ~127
    category = unicodedata.category(sign)
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        char for char in block_chars if unicodedata.category(char) == category
    )


def _permute_characters(
    text: str,
    permutation: Permutation,
    tweak: str,
    alphabet_fn: Callable[[str], str] = _get_alphabet,
) -> str:
    """Permute letters and digits within their alphabets, preserving ASCII case and separators."""
    chars = re.findall(r"[^\W_]", text)
    normalized = [char.lower() if char.isascii() else char for char in chars]
    permuted = permutation.of_symbols(
        normalized, [alphabet_fn(char) for char in normalized], tweak
    )
    case_restored = (
        new.upper() if "A" <= old <= "Z" else new for old, new in zip(chars, permuted)
    )
    return _replace_zero_padded(text, r"[^\W_]", case_restored)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    rev_digits = [int(digit) for digit in reversed(digits)]
    return (
        sum(rev_digits[::2]) + sum(LUHN_DOUBLED[digit] for digit in rev_digits[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _pseudonymise_card(text: str, permutation: Permutation) -> str | None:
    """Pseudonymise a card number, preserving its Luhn remainder.

    16-digit numbers are accepted even if they fail the Luhn check, since a mistyped number still
    exposes most of the real one.
    """
    digits = re.sub("[^0-9]", "", text)
    remainder = luhn_remainder(digits)
    if remainder and len(digits) != 16:
        return None
    payload = _permute_digits(digits[:-1], permutation, f"card{remainder}")
    return _replace_zero_padded(
        text, "[0-9]", f"{payload}{(remainder - luhn_remainder(payload + '0')) % 10}"
    )


def _pseudonymise_iban(text: str, permutation: Permutation) -> str | None:
    if not 15 <= len(text.replace(" ", "")) <= 34 or not 2 <= int(text[2:4]) <= 98:
        return None
    if iban_remainder(text) != 1:
        return None
    country = text[:2]
    account = _permute_characters(text[4:], permutation, f"iban{text[:2]}")
    return f"{country}{98 - iban_remainder(country + '00' + account):02}{account}"


def _pseudonymise_ssn(text: str, permutation: Permutation) -> str | None:
    parts = [int(part) for part in text.split("-")]
    if any(part not in valid_values for part, valid_values in zip(parts, SSN_PARTS)):
        return None
    return _replace_zero_padded(
        text, "[0-9]+", permutation.of_symbols(parts, SSN_PARTS, "ssn")
    )


def _pseudonymise_phone(text: str, permutation: Permutation) -> str | None:
    """Pseudonymise a phone number, keeping country code 1 or 7, or any other's first two digits."""
    digits = re.sub("[^0-9]", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = (
        (1 if digits[0] in "17" else 2) if text.startswith("+") else len(digits) - 10
    )
    return _replace_zero_padded(
        text,
        "[0-9]",
        digits[:prefix_len]
        + _permute_digits(digits[prefix_len:], permutation, "phone"),
    )


def _pseudonymise_ipv4(text: str, permutation: Permutation) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    if max(octets) > 255:
        return None
    ranges = [OCTETS_BY_WIDTH[len(str(octet))] for octet in octets]
    return _replace_zero_padded(
        text, "[0-9]+", permutation.of_symbols(octets, ranges, "ipv4")
    )


def _pseudonymise_date(text: str, permutation: Permutation) -> str | None:
    """Pseudonymise a date, preserving its format.

    Numeric dates ending in the year are parsed month-first if separated by slashes and day-first
    otherwise, falling back to the other order if the result is not a valid date.
    """
    fields = re.findall(r"\w+", text)
    if fields[0].isalpha() or fields[1].isalpha():
        field_orders = ["mdy" if fields[0].isalpha() else "dmy"]
    elif len(fields[0]) == 4:
        field_orders = ["ymd"]
    else:
        field_orders = ["mdy", "dmy"] if "/" in text else ["dmy", "mdy"]
    month_abbrs = [month[:3] for month in MONTHS]
    numbers = [month_abbrs.index(f[:3]) + 1 if f.isalpha() else int(f) for f in fields]
    for order in field_orders:
        try:
            ordinal = date(*(numbers[order.index(part)] for part in "ymd")).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= ordinal <= LAST_DAY:
            return None
        new_offset = permutation.of_number(
            ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"
        )
        new_parts = dict(
            zip("ymd", date.fromordinal(FIRST_DAY + new_offset).timetuple())
        )
        month_name = (MONTHS if fields[order.index("m")] in MONTHS else month_abbrs)[
            new_parts["m"] - 1
        ]
        numeric_parts = (
            new_parts[part] for part, field in zip(order, fields) if field.isdigit()
        )
        return re.sub(
            "[A-Za-z]+", month_name, _replace_zero_padded(text, "[0-9]+", numeric_parts)
        )
    return None


def _pseudonymise_email(text: str, permutation: Permutation) -> str:
    """Pseudonymise an email address, preserving only the top-level domain."""
    address, _, tld = text.rpartition(".")
    return f"{_permute_characters(address, permutation, 'email')}.{tld}"


def _pseudonymise_secret(text: str, permutation: Permutation) -> str:
    """Pseudonymise a hexadecimal secret, preserving the label that precedes it."""
    label = text.rstrip(string.hexdigits)

    def get_hex_alphabet(sign: str) -> str:
        return string.digits if sign.isdigit() else "abcdef"

    return label + _permute_characters(
        text[len(label) :], permutation, "secret", get_hex_alphabet
    )


def _with_token_boundaries(*patterns: str) -> str:
    """Build a regex matching any of ``patterns``, except inside a longer word or dotted number."""
    return rf"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{'|'.join(patterns)})(?!\.?[0-9]|(?!T[0-9])[A-Za-z])"


# When valid matches overlap, the earliest takes precedence; ties go to the format listed first.
FORMATS = {
    "email": IdentifierFormat(
        r"(?<![\w%+-])[\w.%+-]{1,256}+@(?:[\w-]{1,63}+\.){1,16}[^\W\d_]{2,63}",
        _pseudonymise_email,
    ),
    "secret": IdentifierFormat(
        r"""(?i:token|secret|key|password)["']? ?[=:] ?["']?"""
        r"(?=[A-Fa-f]{0,511}[0-9])[0-9A-Fa-f]{16,512}\b",
        _pseudonymise_secret,
    ),
    "iban": IdentifierFormat(
        _with_token_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _pseudonymise_iban,
    ),
    "ipv4": IdentifierFormat(
        _with_token_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), _pseudonymise_ipv4
    ),
    "date": IdentifierFormat(
        _with_token_boundaries(
            r"[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}",
            r"[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4}",
            f"(?:{MONTH_NAME_PATTERN}) [0-9]{{1,2}},? [0-9]{{4}}",
            f"[0-9]{{1,2}} (?:{MONTH_NAME_PATTERN}) [0-9]{{4}}",
        ),
        _pseudonymise_date,
    ),
    "ssn": IdentifierFormat(
        _with_token_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymise_ssn
    ),
    "phone": IdentifierFormat(
        _with_token_boundaries(
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}",
            r"\+[1-9][0-9]{0,14}+(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]{1,10}+){0,6}",
        ),
        _pseudonymise_phone,
    ),
    "card": IdentifierFormat(
        _with_token_boundaries(
            "[0-9]{13,19}",
            r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
            r"[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}",
        ),
        _pseudonymise_card,
    ),
}
