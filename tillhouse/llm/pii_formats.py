"""PII formats: detection patterns, validation and format-preserving pseudonymisation.

Each pseudonymiser takes a match and returns its replacement, or None if the match is invalid.
Values are normalised before being permuted, so ``4111 1111 1111 1111`` and ``4111-1111-1111-1111``
map to the same digits, and a replacement passes the same validation as the original.
"""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from tillhouse.llm.feistel import Cipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Thai, Lao, kana, Han and Hangul, where a value may not be separated from adjacent words by spaces.
_UNSPACED_SCRIPTS = r"฀-໿　-ヿ㐀-鿿가-퟿"
_WORD_CHAR_PATTERN = rf"[^\W{_UNSPACED_SCRIPTS}]"
START = f"(?<!{_WORD_CHAR_PATTERN})"
_END = f"(?!{_WORD_CHAR_PATTERN})"
# Combining accents and vowel signs, from Latin through the Indic scripts.
_COMBINING_MARKS = "".join(
    c for c in map(chr, range(0x300, 0xE00)) if unicodedata.category(c)[0] == "M"
)

# Unicode groups the letters of a script into blocks of roughly this many code points.
_UNICODE_BLOCK_SIZE = 128
# Month names per language, in calendar order.
_ENGLISH_MONTHS = "january february march april may june july august september october november december"
_ENGLISH_SHORT_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec"
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
_GERMAN_MONTHS = (
    "januar februar märz april mai juni juli august september oktober november dezember"
)
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
_ORDINAL_SUFFIX_PATTERN = "(?:st|nd|rd|th)"
# Matches a number or a month name, but not the "of" or "de" between them.
_DATE_FIELD_PATTERN = rf"[0-9]+{_ORDINAL_SUFFIX_PATTERN}?|\w{{3,}}"
# Valid leading digits of payment card numbers.
_CARD_NETWORK_DIGITS = "23456"
# Area numbers that the Social Security Administration issues.
_SSN_AREAS = [area for area in range(1, 900) if area != 666]


def _pseudonymise_card(found: str, cipher: Cipher) -> str | None:
    """Pseudonymise a card number, keeping the network digit and recomputing the Luhn check digit."""
    number = _extract_digits(found)
    if (
        number[0] not in _CARD_NETWORK_DIGITS
        or _luhn_check_digit(number[:-1]) != number[-1]
    ):
        return None
    payload = number[0] + _permute_digits("card", number[1:-1], cipher)
    return _fill_layout(found, payload + _luhn_check_digit(payload))


def _pseudonymise_iban(found: str, cipher: Cipher) -> str | None:
    """Pseudonymise an IBAN, keeping the country code and recomputing the check digits."""
    compact = found.replace(" ", "")
    country, check_digits, account = compact[:2], compact[2:4], compact[4:]
    if (
        not 11 <= len(account) <= 30
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    alphabets = [digits if symbol in digits else ascii_uppercase for symbol in account]
    account = "".join(cipher.symbols(f"iban {country}", account, alphabets))
    return _fill_layout(
        found, country + _iban_check_digits(country, account) + account, "[0-9A-Z]"
    )


def _pseudonymise_ssn(found: str, cipher: Cipher) -> str | None:
    parts = [int(part) for part in found.split("-")]
    valid_ranges = [_SSN_AREAS, range(1, 100), range(1, 10_000)]
    if not all(part in valid_range for part, valid_range in zip(parts, valid_ranges)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.symbols("ssn", parts, valid_ranges))


def _pseudonymise_phone(found: str, cipher: Cipher) -> str | None:
    """Keep the dialling prefix, so a North American number maps alike with or without ``+1``."""
    number = _extract_digits(found)
    if not 8 <= len(number) <= 15:
        return None
    is_international = found.startswith("+") and not number.startswith("1")
    prefix_len = (
        2 if is_international else int(found.startswith("+") or len(number) > 10)
    )
    return _fill_layout(
        found,
        number[:prefix_len] + _permute_digits("phone", number[prefix_len:], cipher),
    )


def _pseudonymise_ipv4(found: str, cipher: Cipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving each octet's digit count and leading zeros."""
    parts = found.split(".")
    octets = [int(part) for part in parts]
    if max(octets) > 255:
        return None
    ranges_by_width = (range(10), range(10, 100), range(100, 256))
    octets = cipher.symbols(
        "ipv4", octets, [ranges_by_width[len(str(n)) - 1] for n in octets]
    )
    return ".".join(str(octet).zfill(len(part)) for octet, part in zip(octets, parts))


def _pseudonymise_ipv6(found: str, cipher: Cipher) -> str | None:
    """Keep the first group and all leading zeros, so compressed and expanded forms map alike."""
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return None
    first_group, *groups = found.lower().split(":")
    # With fewer non-zero groups it identifies no host, and may be a slice like ``rows[2000::2]``.
    if sum(bool(group.strip("0")) for group in groups) < 2:
        return None
    alphabets = list(first_group)
    for group in groups:
        group_alphabets = [_get_hex_alphabet(symbol) for symbol in group.lstrip("0")]
        alphabets += ":" + "0" * (len(group) - len(group_alphabets))
        alphabets += [
            alphabet.lstrip("0") for alphabet in group_alphabets[:1]
        ] + group_alphabets[1:]
    return _permute_characters("ipv6", found, alphabets, cipher)


def _pseudonymise_date(
    found: str, cipher: Cipher, months: Sequence[str] = ()
) -> str | None:
    """Cycle-walk the keyed permutation of days until a date fits the original field widths.

    Every date fits zero-padded numbers and short month names, so all such formats map consistently.
    """
    parts = re.findall(_DATE_FIELD_PATTERN, found)
    numbers = [
        months.index(p.lower()) + 1 if p.isalpha() else int(_extract_digits(p))
        for p in parts
    ]
    for field_order in _candidate_field_orders(parts):
        try:
            day = date(**dict(zip(field_order, numbers)))
        except ValueError:
            continue
        while FIRST_DAY <= day <= LAST_DAY:
            day_offset = cipher.number(
                "date", (day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1
            )
            day = FIRST_DAY + timedelta(day_offset)
            fields = (getattr(day, field) for field in field_order)
            formatted = [
                _format_date_field(part, field, months)
                for part, field in zip(parts, fields)
            ]
            if list(map(len, formatted)) == list(map(len, parts)):
                return _fill_layout(found, formatted, _DATE_FIELD_PATTERN)
    return None


def _pseudonymise_email(found: str, cipher: Cipher) -> str | None:
    """Pseudonymise an email address, keeping the top-level domain."""
    name, _, tld = found.rpartition(".")
    return (
        f"{_permute_characters('email', name, map(_get_alphabet, name), cipher)}.{tld}"
    )


def _pseudonymise_secret(found: str, cipher: Cipher) -> str | None:
    """Pseudonymise a secret. The result is hexadecimal if and only if the original is."""

    def is_hex(text: str) -> bool:
        return set(text) <= set(hexdigits)

    if is_hex(found):
        return _permute_characters(
            "secret", found, map(_get_hex_alphabet, found), cipher
        )
    while is_hex(
        found := _permute_characters("secret", found, map(_get_alphabet, found), cipher)
    ):
        pass
    return found


class PiiFormat(NamedTuple):
    """A PII value matching ``pattern`` directly after ``context``, which is left unchanged."""

    kind: str
    pattern: str
    replace: Callable[[str, Cipher], str | None]
    context: str = ""


def _named_month_date_format(prefix: str, month_names: str, suffix: str) -> PiiFormat:
    """Build the format for dates written as ``prefix``, a month name, ``suffix`` and the year."""
    months = month_names.split()
    variants = [*months, *(name.upper() for name in months if not name.isascii())]
    pattern = f"{prefix}(?ai:{'|'.join(variants)}){suffix}[0-9]{{4}}{_END}"
    return PiiFormat("date", pattern, partial(_pseudonymise_date, months=months))


_MAILBOX_PATTERN = rf"(?:(?:{_WORD_CHAR_PATTERN}|[{_COMBINING_MARKS}.%+-]){{1,64}}+|(?:(?=\w)[{_UNSPACED_SCRIPTS}]){{1,16}}+)"
_DOMAIN_PATTERN = rf"(?:[\w{_COMBINING_MARKS}-]{{1,63}}+\.){{1,8}}(?:[^\W\d_{_UNSPACED_SCRIPTS}]|[{_COMBINING_MARKS}]){{2,24}}"
# Global, unique local and link-local addresses.
_IPV6_PATTERN = (
    "(?ai:(?:[23][0-9a-f]|f[cde])[0-9a-f]{2}(?:::?[0-9a-f]{1,4}){2,7}(?!::?[0-9a-f]))"
)
_TOKEN_PATTERN = "[0-9A-Za-z_+/.-]{15,4095}[0-9A-Za-z_+/-]"
_DAY_PATTERN = "[0-9]{1,2}"

# If several formats match at the same position, the first valid one takes precedence.
FORMATS = (
    PiiFormat(
        "email", f"{_MAILBOX_PATTERN}@{_DOMAIN_PATTERN}{_END}", _pseudonymise_email
    ),
    PiiFormat(
        "secret",
        _TOKEN_PATTERN,
        _pseudonymise_secret,
        context=r"""(?i:key|\w{0,30}?(?:token|secret|password|_key|apikey))["']? ?[=:] ?["']?""",
    ),
    PiiFormat(
        "secret",
        "[0-9A-Za-z]{16,255}" + _END,
        _pseudonymise_secret,
        context="(?:AKIA|gh[opsu]_|sk-)",
    ),
    PiiFormat(
        "secret",
        _TOKEN_PATTERN,
        _pseudonymise_secret,
        context="(?:AIza|github_pat_|[rs]k_live_|xox[abp]-)",
    ),
    PiiFormat(
        "secret",
        _TOKEN_PATTERN,
        _pseudonymise_secret,
        context="[Bb]earer (?=[A-Za-z_+/.-]{0,64}[0-9])",
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?" + _END,
        _pseudonymise_iban,
    ),
    PiiFormat(
        "iban", r"[A-Z]{2}[0-9]{2}(?: [0-9A-Z]{4}){3,7}" + _END, _pseudonymise_iban
    ),
    PiiFormat("card", "[0-9]{13,19}" + _END, _pseudonymise_card),
    PiiFormat("card", "[0-9]{4}(?:[ -][0-9]{4}){3}" + _END, _pseudonymise_card),
    PiiFormat("card", "[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}" + _END, _pseudonymise_card),
    PiiFormat("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END, _pseudonymise_ssn),
    PiiFormat(
        "ipv4",
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])" + _END,
        _pseudonymise_ipv4,
    ),
    PiiFormat("ipv6", _IPV6_PATTERN + r"(?!\.[0-9])" + _END, _pseudonymise_ipv6),
    PiiFormat(
        "date", "[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}(?![0-9])", _pseudonymise_date
    ),
    PiiFormat(
        "date",
        "[0-9]{1,2}(?:-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{4}" + _END,
        _pseudonymise_date,
    ),
    PiiFormat("date", r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}" + _END, _pseudonymise_date),
    _named_month_date_format(
        f"{_DAY_PATTERN}(?:[ -]|{_ORDINAL_SUFFIX_PATTERN} (?:of )?)",
        _ENGLISH_SHORT_MONTHS,
        "[ -]",
    ),
    _named_month_date_format(
        f"{_DAY_PATTERN}(?:[ -]|{_ORDINAL_SUFFIX_PATTERN} (?:of )?)",
        _ENGLISH_MONTHS,
        "[ -]",
    ),
    _named_month_date_format(
        "", _ENGLISH_SHORT_MONTHS, f" {_DAY_PATTERN}{_ORDINAL_SUFFIX_PATTERN}?, "
    ),
    _named_month_date_format(
        "", _ENGLISH_MONTHS, f" {_DAY_PATTERN}{_ORDINAL_SUFFIX_PATTERN}?, "
    ),
    _named_month_date_format(f"{_DAY_PATTERN} ", _FRENCH_MONTHS, " "),
    _named_month_date_format(rf"{_DAY_PATTERN}\. ", _GERMAN_MONTHS, " "),
    _named_month_date_format(f"{_DAY_PATTERN} de ", _SPANISH_MONTHS, " de "),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        + _END,
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]" + _END,
        _pseudonymise_phone,
    ),
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _permute_digits(tweak: str, number: str, cipher: Cipher) -> str:
    return str(cipher.number(tweak, int(number), 10 ** len(number))).zfill(len(number))


def _fill_layout(
    layout: str, replacements: Iterable[str], slot_pattern: str = "[0-9]"
) -> str:
    replacements = iter(replacements)
    return re.sub(slot_pattern, lambda _: next(replacements), layout)


def _permute_characters(
    tweak: str, text: str, alphabets: Iterable[str], cipher: Cipher
) -> str:
    """Permute each character within its lowercase alphabet, preserving its case."""
    lowercased = [
        symbol.lower() if _has_two_cases(symbol) else symbol for symbol in text
    ]
    permuted = cipher.symbols(tweak, lowercased, list(alphabets))
    return "".join(
        new if old == lower else new.upper()
        for old, lower, new in zip(text, lowercased, permuted)
    )


def _has_two_cases(symbol: str) -> bool:
    swapped = symbol.swapcase()
    return len(swapped) == 1 and swapped != symbol and swapped.swapcase() == symbol


def _get_alphabet(symbol: str) -> str:
    """Return the letters or digits in the same character class and Unicode block as ``symbol``.

    A non-alphanumeric symbol is its own alphabet, so it is never changed.
    """

    def get_char_class(char: str) -> tuple[str, bool]:
        return unicodedata.category(char), _has_two_cases(char)

    if not symbol.isalnum():
        return symbol
    symbol = symbol.lower() if _has_two_cases(symbol) else symbol
    if symbol.isascii():
        return digits if symbol in digits else ascii_lowercase
    block_start = ord(symbol) // _UNICODE_BLOCK_SIZE * _UNICODE_BLOCK_SIZE
    char_class = get_char_class(symbol)
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + _UNICODE_BLOCK_SIZE))
        if get_char_class(char) == char_class
    )


def _get_hex_alphabet(symbol: str) -> str:
    return digits if symbol in digits else "abcdef"


def _candidate_field_orders(parts: Sequence[str]) -> list[tuple[str, str, str]]:
    """Return the possible date field orders, preferring day-first when the date is ambiguous."""
    if parts[0].isalpha():
        return [("month", "day", "year")]
    if len(_extract_digits(parts[0])) == 4:
        return [("year", "month", "day")]
    if parts[1].isalpha():
        return [("day", "month", "year")]
    return [("day", "month", "year"), ("month", "day", "year")]


def _format_date_field(part: str, number: int, months: Sequence[str]) -> str:
    if part.isdigit():
        return str(number).zfill(len(part))
    if not part.isalpha():
        ordinal_suffixes = {} if number // 10 == 1 else {1: "st", 2: "nd", 3: "rd"}
        padding = "0" if part.startswith("0") else ""
        return f"{padding}{number}{ordinal_suffixes.get(number % 10, 'th')}"
    name = months[number - 1]
    return name.upper() if part.isupper() else name if part.islower() else name.title()


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"
