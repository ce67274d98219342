"""Personal identifier (PII) formats: detection, validation and format-preserving permutation."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, digits

# A keyed permutation of records: it takes the fields, their domains and a tweak.
Permute = Callable[[Sequence, Sequence[Sequence], str], list]

_ALPHABETS = (digits, ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
_ALPHABET_OF = {
    char: alphabet for alphabet in _ALPHABETS for char in alphabet + alphabet.upper()
}

# Valid area, group and serial numbers of a US social security number.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {name[:3]: number for number, name in enumerate(_MONTHS, 1)}
# Supported date layouts, each also accepted without leading zeros. The first match takes priority.
_PADDED_LAYOUTS = (
    "{year}-{month:02}-{day:02}",
    "{year}/{month:02}/{day:02}",
    "{month:02}/{day:02}/{year}",
    "{day:02}/{month:02}/{year}",
    "{day:02}.{month:02}.{year}",
    "{day:02}-{month:02}-{year}",
    "{month:02}-{day:02}-{year}",
    "{day:02} {month_name:.3} {year}",
    "{day:02} {month_name} {year}",
    "{month_name:.3} {day:02}, {year}",
    "{month_name} {day:02}, {year}",
)
_DATE_FIELDS = {
    layout: re.findall("year|month|day", layout)
    for layout in (
        *_PADDED_LAYOUTS,
        *[padded.replace(":02", "") for padded in _PADDED_LAYOUTS],
    )
}


def _normalise_alphanumeric(value: str) -> str:
    """Return only the letters and digits of ``value``, in lower case."""
    return "".join(char for char in value if char in _ALPHABET_OF).lower()


def _apply_original_format(value: str, symbols: Iterable[str]) -> str:
    """Replace the alphanumerics in ``value`` with ``symbols``, preserving separators and case."""
    replacements = iter(symbols)
    chars = [next(replacements) if char in _ALPHABET_OF else char for char in value]
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, chars)
    )


def _permute_chars(symbols: str, permute: Permute, tweak: str) -> str:
    return "".join(permute(symbols, [_ALPHABET_OF[char] for char in symbols], tweak))


def _luhn_check_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _is_card(value: str) -> bool:
    return _luhn_check_digit(_normalise_alphanumeric(value)[:-1]) == value[-1]


def _permute_card(value: str, permute: Permute) -> str:
    payload = value[0] + _permute_chars(
        _normalise_alphanumeric(value)[1:-1], permute, f"card {value[0]}"
    )
    return _apply_original_format(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def _is_iban(value: str) -> bool:
    iban = _normalise_alphanumeric(value)
    return 15 <= len(iban) <= 34 and _iban_check_digits(iban[:2], iban[4:]) == iban[2:4]


def _permute_iban(value: str, permute: Permute) -> str:
    country = value[:2].lower()
    account = _permute_chars(
        _normalise_alphanumeric(value)[4:], permute, f"iban {country}"
    )
    return _apply_original_format(
        value, country + _iban_check_digits(country, account) + account
    )


def _is_ssn(value: str) -> bool:
    return all(
        int(field) in domain for field, domain in zip(value.split("-"), _SSN_FIELDS)
    )


def _permute_ssn(value: str, permute: Permute) -> str:
    area, group, serial = permute(
        [int(field) for field in value.split("-")], _SSN_FIELDS, "ssn"
    )
    return f"{area:03}-{group:02}-{serial:04}"


def _is_phone(value: str) -> bool:
    return 8 <= len(_normalise_alphanumeric(value)) <= 15


def _permute_phone(value: str, permute: Permute) -> str:
    number = _normalise_alphanumeric(value)
    if value.startswith("+"):
        prefix_len = 1 if number[0] in "17" else 2
    else:
        prefix_len = len(number) - 10
    return _apply_original_format(
        value,
        number[:prefix_len] + _permute_chars(number[prefix_len:], permute, "phone"),
    )


def _is_ipv4(value: str) -> bool:
    return all(int(octet) in _OCTET_RANGES[len(octet)] for octet in value.split("."))


def _permute_ipv4(value: str, permute: Permute) -> str:
    octets = value.split(".")
    permuted = permute(
        list(map(int, octets)), [_OCTET_RANGES[len(octet)] for octet in octets], "ipv4"
    )
    return ".".join(map(str, permuted))


def _format_date(day: date, layout: str) -> str:
    month_name = _MONTHS[day.month - 1]
    return layout.format(
        year=day.year, month=day.month, day=day.day, month_name=month_name
    )


def _parse_date(value: str) -> tuple[date, str] | None:
    """Parse ``value`` into a date and its layout, or return None if invalid or out of range."""
    parts = re.findall(r"\w+", value)
    numbers = [
        int(part) if part.isdigit() else _MONTH_NUMBERS[part[:3]] for part in parts
    ]
    for layout, fields in _DATE_FIELDS.items():
        with suppress(ValueError):
            day = date(**dict(zip(fields, numbers)))
            if day.toordinal() in _DATE_ORDINALS and _format_date(day, layout) == value:
                return day, layout
    return None


def _is_date(value: str) -> bool:
    return _parse_date(value) is not None


def _permute_date(value: str, permute: Permute) -> str:
    """Cycle-walk the permutation to a date of the same length that parses with the same layout."""
    day, layout = _parse_date(value)
    while True:
        day = date.fromordinal(*permute([day.toordinal()], [_DATE_ORDINALS], "date"))
        candidate = _format_date(day, layout)
        if len(candidate) == len(value) and _parse_date(candidate) == (day, layout):
            return candidate


def _is_email(value: str) -> bool:
    return len(value) <= 254 and bool(_normalise_alphanumeric(value.partition("@")[0]))


def _permute_email(value: str, permute: Permute) -> str:
    local_part, _, domain = value.partition("@")
    permuted = _permute_chars(
        _normalise_alphanumeric(local_part), permute, f"email {domain.lower()}"
    )
    return f"{_apply_original_format(local_part, permuted)}@{domain}"


@dataclass(frozen=True)
class IdentifierFormat:
    """The regex, validator and permutation function for one kind of identifier."""

    pattern: re.Pattern
    is_valid: Callable[[str], bool]
    other: Callable[[str, Permute], str]


def _compile_with_boundaries(*alternatives: str) -> re.Pattern:
    return re.compile(rf"(?<![0-9A-Za-z])(?a:{'|'.join(alternatives)})(?![0-9A-Za-z])")


_EMAIL = re.compile(r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}")
_IBAN = _compile_with_boundaries(
    r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
)
_CARD = _compile_with_boundaries(
    r"(?<!\d\.)(?:\d{16}|[2-6]\d{12,18})",
    r"\d{4}(?:[ -]\d{4}){3}",
    r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
)
_SSN = _compile_with_boundaries(r"\d{3}-\d\d-\d{4}")
_IPV4 = _compile_with_boundaries(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)")
_MONTH = f"(?:{'|'.join(_MONTH_NUMBERS)})[a-z]{{0,6}}"
_DATE = re.compile(
    r"(?<![0-9A-Za-z])(?a:\d{4}([/-])\d\d?\1\d\d?|\d\d?([/.-])\d\d?\2\d{4}"
    rf"|\d\d? {_MONTH} \d{{4}}|{_MONTH} \d\d?, \d{{4}})(?![0-9])"
)
_PHONE = _compile_with_boundaries(
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
    r"\+1(?:[ .-]?\d){10}",
    r"\+[2-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){5,12}",
)

FORMATS = {
    "email": IdentifierFormat(_EMAIL, _is_email, _permute_email),
    "iban": IdentifierFormat(_IBAN, _is_iban, _permute_iban),
    "card": IdentifierFormat(_CARD, _is_card, _permute_card),
    "ssn": IdentifierFormat(_SSN, _is_ssn, _permute_ssn),
    "ipv4": IdentifierFormat(_IPV4, _is_ipv4, _permute_ipv4),
    "date": IdentifierFormat(_DATE, _is_date, _permute_date),
    "phone": IdentifierFormat(_PHONE, _is_phone, _permute_phone),
}

# Every identifier contains one of these characters, and starts at most 64 characters before it.
PREFILTER_PATTERN = re.compile("[0-9@]")
_LOOKBACK_CHARS = 64
_CANDIDATE_START = re.compile(
    rf"(?<!\w)\w[\w.%+-]*@|[+(]|(?:[A-Z][A-Z]|{_MONTH} |(?<![0-9A-Za-z]))[0-9]"
)


def find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each valid, non-overlapping identifier, left to right."""
    pos = 0
    while prefilter_match := PREFILTER_PATTERN.search(text, pos):
        search_bounds = (
            max(pos, prefilter_match.start() - _LOOKBACK_CHARS),
            prefilter_match.end() + _LOOKBACK_CHARS,
        )
        candidate = _CANDIDATE_START.search(text, *search_bounds)
        if candidate is None or candidate.start() > prefilter_match.start():
            pos = prefilter_match.end()
        elif identifier := _match_identifier_at(text, candidate.start()):
            yield identifier
            pos = identifier[2]
        else:
            pos = candidate.start() + 1


def _match_identifier_at(text: str, start: int) -> tuple[str, int, int] | None:
    for kind, identifier_format in FORMATS.items():
        end = len(text)
        while match := identifier_format.pattern.match(text, start, end):
            if identifier_format.is_valid(match[0]):
                return kind, start, match.end()
            # A match on a space-separated number may include the next word, so retry without it.
            end = start + max(match[0].rfind(" "), 0)
    return None
