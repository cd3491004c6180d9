"""PII formats: detection patterns, validation and format-preserving pseudonymisation for each type."""

import re
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from tillroll.llm.feistel import KeyedPermutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
# Email address characters are substituted within their own alphabet: Latin, digits, accented, Greek or Cyrillic.
_ADDRESS_ALPHABETS = (
    ascii_lowercase,
    digits,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for a US social security number.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


class PiiFormat(NamedTuple):
    """A PII format. `rewrite` returns the pseudonym for a match of `pattern`, or None if it fails validation."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, KeyedPermutation], str | None]


def _rewrite_email(match: re.Match, permute: KeyedPermutation) -> str:
    """Permute the mailbox and domain separately, ignoring case. Punctuation and the top-level domain are preserved."""
    return f"{_rewrite_name(match['box'], permute, 'mailbox')}@{_rewrite_name(match['domain'], permute, 'domain')}{match['top']}"


def _rewrite_name(name: str, permute: KeyedPermutation, tweak: str) -> str:
    lower_chars = [char.lower() for char in name]
    alphabets = [
        next((alphabet for alphabet in _ADDRESS_ALPHABETS if char in alphabet), [char])
        for char in lower_chars
    ]
    permuted = permute.symbols(lower_chars, alphabets, tweak)
    cased_chars = (
        old if new == old.lower() else new.upper() if old.isupper() else new
        for old, new in zip(name, permuted)
    )
    return "".join(cased_chars)


def _rewrite_iban(match: re.Match, permute: KeyedPermutation) -> str | None:
    """Permute the account number, preserving the country code and recomputing the check digits."""
    iban = match[0].replace(" ", "")
    country, check_digits, account = iban[:2], iban[2:4], iban[4:]
    if len(iban) < 15 or check_digits != _iban_check_digits(country, account):
        return None
    alphabets = [digits if char in digits else ascii_uppercase for char in account]
    account = "".join(permute.symbols(account, alphabets, "iban"))
    return _replace_symbols(
        match[0], "[^ ]", country + _iban_check_digits(country, account) + account
    )


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02}"


def _rewrite_card(match: re.Match, permute: KeyedPermutation) -> str | None:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""
    network_digit, *middle_digits, check_digit = re.findall("[0-9]", match[0])
    if check_digit != _luhn_check_digit([network_digit, *middle_digits]):
        return None
    payload = [
        network_digit,
        *permute.symbols(middle_digits, [digits] * len(middle_digits), "card"),
    ]
    return _replace_symbols(match[0], "[0-9]", [*payload, _luhn_check_digit(payload)])


def _luhn_check_digit(payload: list[str]) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(payload))
        )
        % 10
    )


def _rewrite_ssn(match: re.Match, permute: KeyedPermutation) -> str | None:
    fields = [int(field) for field in match[0].split("-")]
    if not all(
        field in valid_values for field, valid_values in zip(fields, _SSN_FIELDS)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*permute.symbols(fields, _SSN_FIELDS, "ssn"))


def _rewrite_ip_address(match: re.Match, permute: KeyedPermutation) -> str | None:
    fields = match[0].split(".")
    octets = [int(field) for field in fields]
    ranges = [_OCTETS_BY_WIDTH[len(field)] for field in fields]
    if not all(octet in valid_range for octet, valid_range in zip(octets, ranges)):
        return None
    return ".".join(map(str, permute.symbols(octets, ranges, "ip")))


def _rewrite_phone(match: re.Match, permute: KeyedPermutation) -> str:
    """Permute the digits after the country code, so a North American number maps the same way with or without it."""
    national_digits = re.findall("[0-9]", match["number"])
    permuted = permute.symbols(
        national_digits, [digits] * len(national_digits), "phone"
    )
    return (match["prefix"] or "") + _replace_symbols(
        match["number"], "[0-9]", permuted
    )


def _rewrite_date(match: re.Match, permute: KeyedPermutation) -> str | None:
    """Permute a date consistently across formats. Numeric dates ending in the year are parsed day-first if possible.

    Days after the 12th map to days after the 12th, so an unambiguous day/month order stays unambiguous.
    """
    day_group, month_group = "day", "month"
    if (
        match[month_group].isdigit()
        and int(match[month_group]) > 12
        and match.start(day_group) < match.start(month_group)
    ):
        day_group, month_group = month_group, day_group
    has_month_name = not match[month_group].isdigit()
    try:
        month_number = (
            _SHORT_MONTHS.index(match[month_group][:3]) + 1
            if has_month_name
            else int(match[month_group])
        )
        old_date = new_date = date(
            int(match["year"]), month_number, int(match[day_group])
        )
    except ValueError:
        return None
    min_ordinal = FIRST_DAY.toordinal()
    num_days = (LAST_DAY - FIRST_DAY).days + 1
    while new_date == old_date or (new_date.day > 12) != (old_date.day > 12):
        new_date = date.fromordinal(
            min_ordinal
            + permute.number(new_date.toordinal() - min_ordinal, num_days, "date")
        )
    if has_month_name:
        width = 2 if match[day_group].startswith("0") else 1
        month_text = (_MONTHS if match[month_group] in _MONTHS else _SHORT_MONTHS)[
            new_date.month - 1
        ]
    else:
        width = min(len(match[day_group]), len(match[month_group]))
        month_text = f"{new_date.month:0{width}}"
    fields = {
        "year": str(new_date.year),
        month_group: month_text,
        day_group: f"{new_date.day:0{width}}",
    }
    text = match[0]
    for group in sorted(fields, key=match.start, reverse=True):
        text = (
            text[: match.start(group) - match.start()]
            + fields[group]
            + text[match.end(group) - match.start() :]
        )
    return text


def _replace_symbols(text: str, pattern: str, symbols: Iterable[str]) -> str:
    """Replace each match of `pattern` in `text` with the next item from `symbols`."""
    symbol_iter = iter(symbols)
    return re.sub(pattern, lambda _: next(symbol_iter), text)


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile `pattern` so it does not match inside a longer word or number. An ISO 8601 time suffix may follow."""
    return re.compile(
        rf"(?<!\w)(?<!\d[.-])(?:{pattern})(?:(?=T\d\d:)|(?!\w|[.-]\d))", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_EMAIL_PATTERN = r"(?<![\w.%+-])(?P<box>[\w.%+-]{1,64}+)@(?P<domain>(?:[\w-]{1,63}+\.){1,8})(?P<top>[A-Za-z]{2,24})"

# Listed in priority order: when matches overlap, the earlier format takes precedence.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN), _rewrite_email),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _rewrite_iban,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _rewrite_ip_address,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?P<prefix>\+?1[ .-]?)?(?P<number>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"
        ),
        _rewrite_phone,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"(?<!\+)(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
        ),
        _rewrite_card,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(
            rf"{_YEAR}(?P<mark>[-/])(?P<month>\d\d?)(?P=mark){_DAY}"
        ),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(
            rf"{_DAY}(?P<mark>[-/.])(?P<month>\d\d?)(?P=mark){_YEAR}"
        ),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME_PATTERN},? {_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?P<prefix>\+(?:[17]|[2-689]\d))(?P<number>(?:\)?[ .-]?\(?\d){7,13})"
        ),
        _rewrite_phone,
    ),
)
