"""Keyed, format-preserving pseudonymisation of PII, using only Spark expressions and no shuffle.

Only valid values are replaced, and their pseudonyms are valid too: card numbers pass the Luhn check, IBANs pass
the mod-97 check, and dates exist. For a given key, equal values get equal pseudonyms across documents and
formats, and distinct values never collide.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import let
from martwright.llm.feistel import FeistelNetwork
from martwright.operators.calendar import MONTH_NAMES

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
}

# There are 73,049 days from 1900 through 2099, which is the product of these two bases.
FIRST_DAY = date(1900, 1, 1)
DAY_BASES = (4297, 17)

_MONTH = "|".join(MONTH_NAMES)
# Maps each date regex, with capture groups for year, month and day, to its Spark datetime pattern.
DATE_FORMATS = {
    r"(\d{4})-(\d\d)-(\d\d)": "yyyy-MM-dd",
    r"(\d\d)/(\d\d)/(\d{4})": "MM/dd/yyyy",
    r"(\d\d)\.(\d\d)\.(\d{4})": "dd.MM.yyyy",
    rf"({_MONTH}) ([1-9]\d?), (\d{{4}})": "MMMM d, yyyy",
    rf"([1-9]\d?) ({_MONTH}) (\d{{4}})": "d MMMM yyyy",
}

_DIGIT = "[0-9]"
_HEX = "[0-9A-Fa-f]"
_LETTER_OR_DIGIT = "[0-9A-Za-z]"
_HEX_GROUP = f"(?::{_HEX}{{1,4}})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Lookarounds that prevent a match inside a longer number, such as a decimal or a version string.
_BEFORE = r"(?<!\d[.-])"
_AFTER = r"(?![0-9A-Za-z]|[.-]\d)"


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th replacement."""
    segments = F.split(text, pattern)
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _transform_digits(value: Column, transform: Callable[[Column], Column]) -> Column:
    """Apply ``transform`` to the array of digits in ``value``, preserving all other characters."""
    return _replace_matches(
        value,
        _DIGIT,
        let(_extract_matches(value, _DIGIT).cast("array<bigint>"), transform),
    )


def _permute_in_range(
    numbers: Column, lower_bounds: Column, range_sizes: Column, permute: FeistelNetwork
) -> Column:
    """Permute numbers, keeping each within ``[lower_bound, lower_bound + range_size)``."""
    permuted = permute(
        F.zip_with(numbers, lower_bounds, lambda number, low: number - low), range_sizes
    )
    return F.zip_with(permuted, lower_bounds, lambda number, low: number + low)


def _permute_digits(digits: Column, permute: FeistelNetwork) -> Column:
    return permute(digits, F.array_repeat(F.lit(10), F.size(digits)))


def _permute_characters(characters: Column, permute: FeistelNetwork) -> Column:
    """Permute ASCII characters so that digits stay digits and letters keep their case."""

    def get_lower_bound(char: Column) -> Column:
        return (
            F.when(char <= "9", ord("0"))
            .when(char <= "Z", ord("A"))
            .otherwise(ord("a"))
        )

    range_sizes = F.transform(
        characters,
        lambda char: F.when(char <= "9", 10).otherwise(len(string.ascii_uppercase)),
    )
    codes = F.transform(characters, lambda char: F.ascii(char))
    return F.transform(
        _permute_in_range(
            codes, F.transform(characters, get_lower_bound), range_sizes, permute
        ),
        lambda code: F.char(code),
    )


def _permute_email(value: Column, permute: FeistelNetwork) -> Column:
    """Permute everything but the top-level domain, since a domain name can also identify a person."""
    tld = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(
        _replace_matches(
            prefix,
            _LETTER_OR_DIGIT,
            _permute_characters(_extract_matches(prefix, _LETTER_OR_DIGIT), permute),
        ),
        tld,
    )


def _permute_iban(value: Column, permute: FeistelNetwork) -> Column:
    def compute_check_digits(country: Column, account: Column) -> Column:
        numbers = F.transform(
            F.concat(account, country), lambda char: F.conv(char, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.split(F.format_string("%02d", 98 - remainder * 100 % 97), "")

    def permute_if_valid(characters: Column) -> Column:
        country, check_digits, account = (
            F.slice(characters, start, size)
            for start, size in ((1, 2), (3, 2), (5, 30))
        )
        pseudonym = let(
            _permute_characters(account, permute),
            lambda permuted: F.concat(
                country, compute_check_digits(country, permuted), permuted
            ),
        )
        return F.when(
            check_digits == compute_check_digits(country, account), pseudonym
        ).otherwise(characters)

    return _replace_matches(
        value,
        _LETTER_OR_DIGIT,
        let(_extract_matches(value, _LETTER_OR_DIGIT), permute_if_valid),
    )


def _try_permute_card(digits: Column, permute: FeistelNetwork) -> Column:
    """Permute a card number, preserving its two-digit network prefix, or return null if it is invalid.

    The prefix 20 is rejected: no card starts with it, but a list of years does.
    """

    def append_check_digit(digits: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            F.reverse(digits), lambda d, i: F.when(i % 2 == 0, doubled[d]).otherwise(d)
        )
        return F.array_append(
            digits,
            F.pmod(
                F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, x: acc - x), 10
            ),
        )

    prefix = F.slice(digits, 1, 2)
    account = F.slice(digits, 3, F.size(digits) - 3)
    is_card = (10 * digits[0] + digits[1]).between(21, 69) & (
        digits == append_check_digit(F.concat(prefix, account))
    )
    return F.when(
        is_card,
        let(F.concat(prefix, _permute_digits(account, permute)), append_check_digit),
    )


def _permute_cards(value: Column, permute: FeistelNetwork) -> Column:
    """Permute one card number, or the cards in a longer run of four-digit groups, where any group may start one.

    Cards aligned to a multiple of four groups take precedence; unaligned cards that overlap them are skipped.
    """

    def permute_candidates(digits: Column) -> Column:
        card_length = F.when(F.size(digits) < 20, F.size(digits)).otherwise(16)
        starts = F.sequence(F.lit(0), F.size(digits) - card_length, F.lit(4))
        candidates = F.transform(
            starts,
            lambda start: F.transform(
                F.sequence(start, start + card_length - 1), lambda i: digits[i]
            ),
        )
        return F.transform(
            candidates, lambda candidate: _try_permute_card(candidate, permute)
        )

    def resolve_overlaps(cards: Column) -> Column:
        def is_eligible(group: Column) -> Column:
            aligned = group - group % 4
            return (group == aligned) | F.coalesce(
                cards[aligned], F.get(cards, aligned + 4)
            ).isNull()

        return F.transform(cards, lambda card, group: F.when(is_eligible(group), card))

    def get_replacement_digit(cards: Column, position: Column) -> Column:
        groups = (F.shiftright(position, 2) - lookback for lookback in range(5))
        return F.coalesce(
            *(F.get(F.get(cards, group), position - 4 * group) for group in groups)
        )

    def replace_digits(digits: Column) -> Column:
        cards = let(permute_candidates(digits), resolve_overlaps)
        return let(
            cards,
            lambda cards: F.transform(
                digits,
                lambda digit, i: F.coalesce(get_replacement_digit(cards, i), digit),
            ),
        )

    return _transform_digits(value, replace_digits)


def _permute_north_american_phone(value: Column, permute: FeistelNetwork) -> Column:
    """Permute a North American phone number, preserving the country code.

    The area code and exchange start with 0 or 1, which are never assigned, only if the originals did.
    """

    def replace_digits(digits: Column) -> Column:
        national_number = F.slice(digits, -10, 10)

        def select_per_digit(default: int, unassigned: int, assigned: int) -> Column:
            return F.transform(
                national_number,
                lambda digit, i: F.when(~i.isin(0, 3), default)
                .when(digit < 2, unassigned)
                .otherwise(assigned),
            )

        permuted = _permute_in_range(
            national_number,
            select_per_digit(0, 0, 2),
            select_per_digit(10, 2, 8),
            permute,
        )
        return F.concat(F.slice(digits, 1, F.size(digits) - 10), permuted)

    return _transform_digits(value, replace_digits)


def _permute_international_phone(value: Column, permute: FeistelNetwork) -> Column:
    """Permute a phone number, preserving the first two digits, which are usually the country code."""

    def replace_digits(digits: Column) -> Column:
        return F.concat(
            F.slice(digits, 1, 2), _permute_digits(F.slice(digits, 3, 13), permute)
        )

    return _transform_digits(value, replace_digits)


def _permute_ssn(value: Column, permute: FeistelNetwork) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 excluding 666, group 1-99 and serial 1-9999."""

    def shift_area_from_666(parts: Column, offset: int) -> Column:
        return F.array(
            F.when(parts[0] >= 666, parts[0] + offset).otherwise(parts[0]),
            parts[1],
            parts[2],
        )

    contiguous = shift_area_from_666(F.split(value, "-").cast("array<bigint>"), -1)
    permuted = _permute_in_range(
        contiguous, F.lit([1, 1, 1]), F.lit([898, 99, 9999]), permute
    )
    valid_parts = let(permuted, lambda parts: shift_area_from_666(parts, 1))
    return let(
        valid_parts,
        lambda parts: F.format_string("%03d-%02d-%04d", parts[0], parts[1], parts[2]),
    )


def _permute_ipv4(value: Column, permute: FeistelNetwork) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")

    def select_by_length(*options: int) -> Column:
        return F.transform(
            octets, lambda octet: F.element_at(F.lit(list(options)), F.length(octet))
        )

    permuted = _permute_in_range(
        octets.cast("array<bigint>"),
        select_by_length(0, 10, 100),
        select_by_length(10, 90, 156),
        permute,
    )
    return F.array_join(permuted.cast("array<string>"), ".")


def _permute_ipv6(value: Column, permute: FeistelNetwork) -> Column:
    """Permute all groups but the first. Leading zeros are preserved so that compressed and expanded forms agree."""
    significant_pattern = f"(?<=:0{{0,3}})[1-9A-Fa-f]{_HEX}*"
    parts = _extract_matches(value, significant_pattern)
    lower_bounds = F.transform(
        parts, lambda part: F.pow(F.lit(16), F.length(part) - 1).cast("bigint")
    )
    numbers = F.transform(parts, lambda part: F.conv(part, 16, 10).cast("bigint"))
    permuted = _permute_in_range(
        numbers, lower_bounds, F.transform(lower_bounds, lambda low: 15 * low), permute
    )
    formatted = _replace_matches(
        value, significant_pattern, F.transform(permuted, lambda number: F.hex(number))
    )
    return let(
        formatted,
        lambda text: F.when(value.rlike("[A-F]"), text).otherwise(F.lower(text)),
    )


def _permute_date(value: Column, permute: FeistelNetwork) -> Column:
    """Permute a date, preserving its format. Parsing and formatting are independent of the session time zone."""
    format_matches = [
        (value.rlike(f"^{pattern}$"), fmt) for pattern, fmt in DATE_FORMATS.items()
    ]
    parsed_date = F.coalesce(
        *(_parse_date(value, pattern, fmt) for pattern, fmt in DATE_FORMATS.items())
    )
    high_base, low_base = DAY_BASES

    def format_like_input(day: Column) -> Column:
        return F.coalesce(
            *(
                F.when(is_match, _format_date(day, fmt))
                for is_match, fmt in format_matches
            )
        )

    def permute_if_in_range(day_offset: Column) -> Column:
        permuted = permute(
            F.array(F.floor(day_offset / low_base), day_offset % low_base),
            F.lit(list(DAY_BASES)),
        )
        day = let(
            permuted,
            lambda digits: F.date_add(
                F.lit(FIRST_DAY), (digits[0] * low_base + digits[1]).cast("int")
            ),
        )
        return F.when(
            day_offset.between(0, high_base * low_base - 1), let(day, format_like_input)
        ).otherwise(value)

    return let(F.datediff(parsed_date, F.lit(FIRST_DAY)), permute_if_in_range)


def _parse_date(value: Column, pattern: str, fmt: str) -> Column:
    """Parse a date in the given format. Return null if the format doesn't match or the date doesn't exist."""
    group_order = sorted("yMd", key=fmt.index)
    year, month, day = (
        F.regexp_extract(value, f"^{pattern}$", group_order.index(part) + 1)
        for part in "yMd"
    )
    month_number = (
        F.array_position(F.lit(MONTH_NAMES), month) if "MMMM" in fmt else month
    )
    return F.concat_ws("-", year, month_number, day).try_cast("date")


def _format_date(day: Column, fmt: str) -> Column:
    """Format a date with ``to_csv``, since ``date_format`` casts to a timestamp and some time zones skipped a day."""
    return F.to_csv(F.struct(day.alias("day")), {"dateFormat": fmt, "sep": "\t"})


class PiiFormat(NamedTuple):
    """Detection regex and rewrite function for a PII type. Values that fail validation are returned unchanged."""

    pattern: str
    rewrite: Callable[[Column, FeistelNetwork], Column]


PII_FORMATS = {
    "email": PiiFormat(
        r"[\p{IsLatin}0-9._%+-]{1,64}+@(?:[\p{IsLatin}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}+",
        _permute_email,
    ),
    "iban": PiiFormat(
        "(?:"
        + "|".join(
            rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{size - 4}}}"
            for size, countries in IBAN_LENGTHS.items()
        )
        + ")"
        rf"(?!{_LETTER_OR_DIGIT})",
        _permute_iban,
    ),
    "card": PiiFormat(
        _BEFORE
        + r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}(?: \d{4}(?! \d{6} \d{4}))*|[ -]\d{6}[ -]\d{4,5})"
        + _AFTER,
        _permute_cards,
    ),
    "north_american_phone": PiiFormat(
        rf"{_BEFORE}(?:(?:\+1[ .-]?)?\(\d{{3}}\) ?\d{{3}}[ .-]|\+1(?:[ .-]?\d{{3}}){{2}}[ .-]?"
        rf"|(?:1[.-])?(?:[2-9]\d\d[ .-]){{2}})\d{{4}}{_AFTER}",
        _permute_north_american_phone,
    ),
    "international_phone": PiiFormat(
        rf"\+[2-9](?:[ .-]?\d){{7,14}}{_AFTER}", _permute_international_phone
    ),
    "social_security": PiiFormat(
        rf"{_BEFORE}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{_AFTER}",
        _permute_ssn,
    ),
    "ip_address": PiiFormat(
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9A-Za-z]|\.\d)", _permute_ipv4
    ),
    "ipv6_address": PiiFormat(
        rf"[23]{_HEX}{{3}}(?=:)(?:{_HEX_GROUP}{{7}}|(?!(?::?{_HEX_GROUP}){{7}}){_HEX_GROUP}*:(?:{_HEX_GROUP}+|:))"
        rf"(?!:?{_LETTER_OR_DIGIT}|\.\d)",
        _permute_ipv6,
    ),
    "date": PiiFormat(
        rf"{_BEFORE}(?:{'|'.join(DATE_FORMATS)})(?:(?=T\d)|{_AFTER})", _permute_date
    ),
}


def pseudonymise_text(
    text: Column,
    secret: str,
    pii_types: Sequence[str] = tuple(PII_FORMATS),
    backwards: bool = False,
) -> Column:
    """Replace PII of the given types with pseudonyms, or restore the original values if ``backwards`` is set.

    The query plan contains a key derived from ``secret``, so treat plans and event logs as equally sensitive.
    """
    if not secret or not pii_types:
        raise ValueError("pseudonyms need a secret and a kind of data to replace")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pii_pattern = f"(?<!{_LETTER_OR_DIGIT})(?:{'|'.join(PII_FORMATS[pii_type].pattern for pii_type in pii_types)})"

    def rewrite_match(value: Column) -> Column:
        branches = (
            F.when(
                value.rlike(f"^(?:{pattern})$"),
                rewrite(value, FeistelNetwork(key, pii_type, backwards)),
            )
            for pii_type, (pattern, rewrite) in zip(
                pii_types, map(PII_FORMATS.get, pii_types)
            )
        )
        return F.coalesce(*branches, value)

    # Every format contains a digit or an at sign, and checking for those first is far cheaper than the full regex.
    replaced = _replace_matches(
        text,
        pii_pattern,
        F.transform(_extract_matches(text, pii_pattern), rewrite_match),
    )
    return F.when(text.rlike("[0-9@]"), replaced).otherwise(text)


def pseudonymise(
    docs: DataFrame, secret: str, pii_types: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms, preserving all rows and columns.

    Overlapping matches are resolved by start position, then by the order of ``pii_types``. Texts that are null, empty
    or without valid PII are unchanged; long texts are scanned in full. No other column is read,
    so null ids and duplicate rows pass through, and empty input produces empty output.
    """
    return docs.withColumn("text", pseudonymise_text(F.col("text"), secret, pii_types))


def restore(
    docs: DataFrame, secret: str, pii_types: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Reverse ``pseudonymise`` using the same secret.

    Two things can't be recovered: which of two overlapping valid cards in a long run of four-digit groups was
    replaced, and the letter case of an IPv6 address whose pseudonym has no letters.
    """
    return docs.withColumn(
        "text", pseudonymise_text(F.col("text"), secret, pii_types, backwards=True)
    )
