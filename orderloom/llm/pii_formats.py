"""Detection patterns, validation and format-preserving replacement for each PII format."""

import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

from orderloom.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Scripts with no spaces around values: Thai, Lao, Burmese, Khmer, Chinese, Japanese, Korean.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0e00-\u0eff\u1000-\u107f\u1780-\u17ff\u3000-\u9fff\uac00-\ud7ff"
)
# Word characters for boundary checks, excluding the unspaced scripts.
WORD_CHAR_PATTERN = rf"[^\W{_UNSPACED_SCRIPT_RANGES}]"
_EMAIL_LOCAL_PART_PATTERN = (
    rf"(?:{WORD_CHAR_PATTERN}[\w.%+-]{{0,63}}+|(?:(?!{WORD_CHAR_PATTERN})\w){{1,64}}+)"
)
_EMAIL_DOMAIN_PATTERN = rf"(?:[\w-]{{1,63}}\.){{1,16}}(?:[^\W\d_{_UNSPACED_SCRIPT_RANGES}]{{2,63}}|[^\W\d_]{{2,63}})"

# Month names by language.
_ENGLISH_MONTHS = "January February March April May June July August September October November December".split()
_ENGLISH_MONTH_ABBREVIATIONS = [name[:3] for name in _ENGLISH_MONTHS]
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
_GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
_SPANISH_MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()
# Days whose English ordinal suffix is not "th".
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_ORDINAL_SUFFIX_PATTERN = "(?<=[0-9])(?:st|nd|rd|th)"
# In French, only the first of the month takes an ordinal suffix.
_INVALID_FRENCH_SUFFIX_PATTERN = "(?<=[0-9])(?<!^1)er"
# Matches a number or month name, skipping short connectors such as "of" and "de".
_DATE_FIELD_PATTERN = re.compile(r"[0-9]+|[^\W0-9]{3,}")
# IPv4 octet values with one, two and three digits.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
# IPv6 group values, indexed by number of hex digits excluding leading zeros.
_HEX_GROUP_RANGES = (
    range(1),
    *(range(16**digits, 16 ** (digits + 1)) for digits in range(4)),
)
_UNICODE_BLOCK_SIZE = 128


class PiiFormat(NamedTuple):
    """A PII format. ``replace`` maps a ``pattern`` match to its pseudonym, or None if invalid."""

    kind: str
    pattern: str
    replace: Callable[[str, Permutation], str | None]


def _replace_email(address: str, permutation: Permutation) -> str:
    local_part, _, host = address.partition("@")
    return f"{_permute_text(local_part, permutation, f'email:{host.lower()}')}@{host}"


def _replace_card_number(number: str, permutation: Permutation) -> str | None:
    digits = _strip_separators(number)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    account = _permute_text(digits[:-1], permutation, "card")
    return _restore_separators(account + _luhn_check_digit(account), number)


def _replace_iban(number: str, permutation: Permutation) -> str | None:
    characters = _strip_separators(number)
    country = characters[:2]
    check_digits = characters[2:4]
    account = characters[4:]
    if len(account) < 11:
        return None
    if check_digits != _iban_check_digits(country, account):
        # The last group may be a trailing word, such as a currency code, so retry without it.
        prefix, separator, last_group = number.rpartition(" ")
        replaced = _replace_iban(prefix, permutation)
        return replaced and replaced + separator + last_group
    account = _permute_text(account, permutation, f"iban:{country}")
    return _restore_separators(
        country + _iban_check_digits(country, account) + account, number
    )


def _replace_ssn(number: str, permutation: Permutation) -> str | None:
    def is_issuable(candidate: str) -> bool:
        return not re.search("^(000|666|9)|-00-|-0000", candidate)

    if not is_issuable(number):
        return None
    while not is_issuable(number := _permute_text(number, permutation, "ssn")):
        pass
    return number


def _replace_phone(number: str, permutation: Permutation) -> str | None:
    digits = _strip_separators(number)
    if number.startswith("+0"):
        return None
    # Only country codes 1 and 7 have a single digit. For the rest, preserve the first two digits.
    prefix_len = (1 if digits[0] in "17" else 2) if number.startswith("+") else 0
    return _restore_separators(
        digits[:prefix_len] + _permute_text(digits[prefix_len:], permutation, "phone"),
        number,
    )


def _replace_ipv4_address(address: str, permutation: Permutation) -> str | None:
    parts = address.split(".")
    octets = [int(part) for part in parts]
    ranges = [_OCTET_RANGES[len(part) - 1] for part in parts]
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, ranges, strict=True)
    ):
        return None
    return ".".join(map(str, permutation.items(octets, ranges, "ipv4")))


def _replace_ipv6_address(address: str, permutation: Permutation) -> str | None:
    """Permute all but the first group and optional zeros, so all notations map consistently."""
    try:
        IPv6Address(address)
    except AddressValueError:
        return None
    first_group, _, rest = address.partition(":")
    groups = re.findall(r"\w+", rest)
    ranges = [_HEX_GROUP_RANGES[len(group.lstrip("0"))] for group in groups]
    if not any(values := [int(group, 16) for group in groups]):
        return None
    permuted_values = iter(permutation.items(values, ranges, "ipv6"))
    rest = re.sub(
        r"\w+", lambda match: f"{next(permuted_values):0{len(match[0])}x}", rest
    )
    return f"{first_group}:{rest.upper() if address.isupper() else rest}"


def _build_date_replacer(
    field_order: str, months: Sequence[str] = (), least_day: int = 1
) -> Callable[[str, Permutation], str | None]:
    """Build a replacement function for dates with the given field order, such as ``dmy``."""

    def replace(written: str, permutation: Permutation) -> str | None:
        fields = dict(
            zip(field_order, _DATE_FIELD_PATTERN.findall(written), strict=True)
        )
        month_names = (
            [name.upper() for name in months] if fields["m"].isupper() else months
        )
        month = month_names.index(fields["m"]) + 1 if months else int(fields["m"])
        try:
            day = date(int(fields["y"]), month, int(fields["d"]))
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY or day.day < least_day:
            return None
        while (day := _permute_date(day, permutation)).day < least_day:
            pass
        width = 1 if months else min(len(fields["m"]), len(fields["d"]))
        month = month_names[day.month - 1] if months else f"{day.month:0{width}}"
        values = map(
            {"y": str(day.year), "m": month, "d": f"{day.day:0{width}}"}.get,
            field_order,
        )
        replaced = _DATE_FIELD_PATTERN.sub(lambda _: next(values), written)
        replaced = re.sub(_INVALID_FRENCH_SUFFIX_PATTERN, "", replaced)
        return re.sub(
            _ORDINAL_SUFFIX_PATTERN, _ORDINAL_SUFFIXES.get(day.day, "th"), replaced
        )

    return replace


def _replace_slash_date(written: str, permutation: Permutation) -> str | None:
    """Replace a date, trying month-first order first. Unambiguously day-first dates remain so."""
    return _build_date_replacer("mdy")(written, permutation) or _build_date_replacer(
        "dmy", least_day=13
    )(written, permutation)


def _permute_date(day: date, permutation: Permutation) -> date:
    num_days = (LAST_DAY - FIRST_DAY).days + 1
    return FIRST_DAY + timedelta(
        permutation.number((day - FIRST_DAY).days, num_days, "date")
    )


def _permute_text(text: str, permutation: Permutation, domain: str) -> str:
    return "".join(
        permutation.items(
            text, [_get_alphabet(character) for character in text], domain
        )
    )


def _get_alphabet(character: str) -> str:
    """Return the substitution alphabet for a character. Punctuation maps to itself."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) & -_UNICODE_BLOCK_SIZE
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + _UNICODE_BLOCK_SIZE))
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )


def _strip_separators(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _restore_separators(characters: str, template: str) -> str:
    """Format the characters using the separators from ``template``."""
    char_iter = iter(characters)
    return "".join(next(char_iter) if char.isalnum() else char for char in template)


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _build_month_name_format(template: str, months: Sequence[str]) -> PiiFormat:
    """Build a date format from a ``{d}``, ``{m}``, ``{y}`` template. Months may be uppercase."""
    field_order = "".join(re.findall("{([dmy])}", template))
    month_names = "|".join(months)
    day_pattern = f"[0-9]{{1,2}}(?:{_ORDINAL_SUFFIX_PATTERN})?"
    month_pattern = f"(?:{month_names}|{month_names.upper()})"
    return PiiFormat(
        "date",
        template.format(d=day_pattern, m=month_pattern, y="[0-9]{4}"),
        _build_date_replacer(field_order, months),
    )


# If several patterns match at the same position, the first takes precedence.
FORMATS = (
    PiiFormat(
        "email", f"{_EMAIL_LOCAL_PART_PATTERN}@{_EMAIL_DOMAIN_PATTERN}", _replace_email
    ),
    PiiFormat("iban", "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", _replace_iban),
    PiiFormat(
        "iban",
        "[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
        _replace_iban,
    ),
    PiiFormat("card", "[0-9]{13,19}", _replace_card_number),
    PiiFormat(
        "card",
        "[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        _replace_card_number,
    ),
    PiiFormat("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _replace_ssn),
    PiiFormat("ipv4", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _replace_ipv4_address),
    PiiFormat(
        "ipv6", "(?i:[23f][0-9a-f]{3}(?:::?[0-9a-f]{1,4}){2,7})", _replace_ipv6_address
    ),
    PiiFormat(
        "phone", r"(?:\+1[ .-]?)?\([0-9]{3}\)[ -]?[0-9]{3}[ .-][0-9]{4}", _replace_phone
    ),
    PiiFormat(
        "phone", r"(?:\+1[ .-]?)?[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}", _replace_phone
    ),
    PiiFormat("phone", r"\+1 ?[0-9]{3} [0-9]{3}[ -][0-9]{4}", _replace_phone),
    PiiFormat("phone", r"\+[0-9](?:[ ()-]{0,2}[0-9]){7,14}", _replace_phone),
    PiiFormat("date", "[0-9]{4}[/-][0-9]{2}[/-][0-9]{2}", _build_date_replacer("ymd")),
    PiiFormat("date", r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", _build_date_replacer("dmy")),
    PiiFormat("date", "[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}", _replace_slash_date),
    _build_month_name_format("{m} {d},? {y}", _ENGLISH_MONTHS),
    _build_month_name_format("{d} (?:of )?{m},? {y}", _ENGLISH_MONTHS),
    _build_month_name_format(r"{m}\.? {d},? {y}", _ENGLISH_MONTH_ABBREVIATIONS),
    _build_month_name_format("{d}[ /-]{m}[ /-]{y}", _ENGLISH_MONTH_ABBREVIATIONS),
    _build_month_name_format("{d}(?:er)? {m} {y}", _FRENCH_MONTHS),
    _build_month_name_format(r"{d}\. {m} {y}", _GERMAN_MONTHS),
    _build_month_name_format("{d} de {m} de {y}", _SPANISH_MONTHS),
)
