"""Format-preserving, keyed pseudonymisation of PII such as account numbers, dates and addresses.

Each value is encoded as mixed-radix digits whose bases cover exactly the valid values, permuted by
``feistel.permute`` and written back in its original format. Pseudonyms are therefore valid and collision-free,
and equal values get the same one in every document, regardless of punctuation. No Python runs on the executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.functions.once import bind_once
from citytraits.llm import feistel
from citytraits.llm.documents import with_struct_fields

# Takes digits and their bases, and returns the permuted digits.
Permutation = Callable[[Column, Column], Column]

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# The number of days in the years 1900 to 2099, factored into two bases.
_FIRST_DAY, _DAY_BASES = "1900-01-01", (17, 4297)
# Areas 000, 666 and 900+, group 00 and serial 0000 are never issued.
_SSN_BASES, _UNISSUED_AREA = (898, 99, 9999), 666
_MONTHS = "January February March April May June July August September October November December".split()
# Maps each IBAN length to the countries that use it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_ALPHANUMERIC = "[0-9A-Za-z]"


@dataclass(frozen=True)
class _PiiFormat:
    kind: str
    pattern: str
    # Returns the pseudonym of a value that matches the pattern, or null if it fails further validation.
    pseudonym: Callable[[Column, Permutation], Column]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms; add ``n_replaced`` and the PII ``kinds`` in order of appearance.

    Covers card numbers that pass the Luhn check, IBANs with a valid checksum, North American and
    international phone numbers, US social security numbers, IPv4 addresses, the local part of email addresses,
    and calendar dates from 1900 to 2099, either numeric or with an English month name.
    Values that fail validation and all other text are unchanged. Null text stays null, with no replacements.
    Rows are processed independently, regardless of id. A hash of ``key`` appears in the query plan and is as
    sensitive as the key itself, so protect plans and event logs accordingly.
    """
    return with_struct_fields(
        docs, _replace_pii(F.col("text").cast("string"), key, inverse=False)
    )


def reidentify(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key."""
    return with_struct_fields(
        docs, _replace_pii(F.col("text").cast("string"), key, inverse=True)
    )


def _replace_pii(text: Column, key: str, inverse: bool) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a key.")
    pii_pattern = "(?<![0-9A-Za-z])(?:{})(?![0-9A-Za-z])".format(
        "|".join(fmt.pattern for fmt in _PII_FORMATS)
    )

    def build_replacement(value: Column, fmt: _PiiFormat) -> Column:
        derived_key = F.lit(hashlib.sha256(f"{fmt.kind}|{key}".encode()).hexdigest())
        pseudonym = fmt.pseudonym(
            value, partial(feistel.permute, key=derived_key, inverse=inverse)
        )
        replacement = F.struct(
            F.lit(fmt.kind).alias("kind"),
            pseudonym.alias("pseudonym"),
            value.alias("value"),
        )
        return F.when(value.rlike(f"^(?:{fmt.pattern})$"), replacement)

    def apply_replacements(replacements: Column) -> Column:
        def append_replacement(segment: Column, replacement: Column) -> Column:
            return F.concat(
                segment,
                F.coalesce(replacement["pseudonym"], replacement["value"], F.lit("")),
            )

        replaced_text = F.array_join(
            F.zip_with(F.split(text, pii_pattern), replacements, append_replacement), ""
        )
        kinds = F.filter(
            replacements, lambda replacement: replacement["pseudonym"].isNotNull()
        )["kind"]
        return F.struct(
            F.when(F.size(replacements) > 0, replaced_text)
            .otherwise(text)
            .alias("text"),
            F.size(kinds).cast("bigint").alias("n_replaced"),
            kinds.alias("kinds"),
        )

    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pii_pattern), 0)
    ).otherwise(F.array())
    replacements = F.transform(
        matches,
        lambda value: F.coalesce(
            *[build_replacement(value, fmt) for fmt in _PII_FORMATS]
        ),
    )
    return bind_once(replacements, apply_replacements)


def _numbers(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<bigint>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``value`` with ``replacements``, in order."""
    parts = F.zip_with(
        F.split(value, pattern),
        replacements,
        lambda segment, repl: F.concat_ws("", segment, repl),
    )
    return F.array_join(parts, "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.aggregate(
        F.transform(F.reverse(digits), weight_digit),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )


def _permute_card_number(value: Column, permute: Permutation) -> Column:
    """Permute a card number, preserving the first digit (the card network) and recomputing the check digit."""
    digits = _numbers(value, r"\d")
    n_inner = F.size(digits) - 2
    payload = F.concat(
        F.slice(digits, 1, 1),
        permute(F.slice(digits, 2, n_inner), F.array_repeat(F.lit(10), n_inner)),
    )
    new_digits = bind_once(
        payload,
        lambda arr: F.array_append(arr, F.pmod(-_luhn_sum(F.array_append(arr, 0)), 10)),
    )
    return F.when(
        _luhn_sum(digits) % 10 == 0, _replace_matches(value, r"\d", new_digits)
    )


def _permute_us_phone(value: Column, permute: Permutation) -> Column:
    """Permute a phone number, preserving whether its area code and exchange are each valid (start with 2 to 9)."""

    def select_for_digit(
        digit: Column, index: Column, if_valid: int, if_invalid: int, default: int
    ) -> Column:
        return (
            F.when(~index.isin(0, 3), default)
            .when(digit >= 2, if_valid)
            .otherwise(if_invalid)
        )

    digits = _numbers(value, r"\d")
    national_digits = F.slice(digits, -10, 10)
    lower_bounds = F.transform(
        national_digits, lambda digit, index: select_for_digit(digit, index, 2, 0, 0)
    )
    bases = F.transform(
        national_digits, lambda digit, index: select_for_digit(digit, index, 8, 2, 10)
    )
    offsets = permute(
        F.zip_with(national_digits, lower_bounds, lambda digit, lower: digit - lower),
        bases,
    )
    permuted = F.zip_with(offsets, lower_bounds, lambda offset, lower: offset + lower)
    return _replace_matches(
        value, r"\d", F.concat(F.slice(digits, 1, F.size(digits) - 10), permuted)
    )


def _permute_international_phone(value: Column, permute: Permutation) -> Column:
    """Permute all but the first two digits, which identify the country or its region."""
    digits = _numbers(value, r"\d")
    n_remaining = F.size(digits) - 2
    permuted = permute(
        F.slice(digits, 3, n_remaining), F.array_repeat(F.lit(10), n_remaining)
    )
    return _replace_matches(value, r"\d", F.concat(F.slice(digits, 1, 2), permuted))


def _permute_ssn(value: Column, permute: Permutation) -> Column:
    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + F.when(permuted[0] + 1 < _UNISSUED_AREA, 1).otherwise(2)
        return F.format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    parts = _numbers(value, r"\d+")
    digits = F.array(
        parts[0] - F.when(parts[0] < _UNISSUED_AREA, 1).otherwise(2),
        parts[1] - 1,
        parts[2] - 1,
    )
    return bind_once(permute(digits, F.lit(list(_SSN_BASES))), format_ssn)


def _permute_ipv4(value: Column, permute: Permutation) -> Column:
    return F.array_join(
        permute(_numbers(value, r"\d+"), F.lit([256] * 4)).cast("array<string>"), "."
    )


def _permute_date(value: Column, permute: Permutation, fields: str) -> Column:
    """Permute a date. ``fields`` gives the year, month and day order, so a date maps consistently across formats.

    ``M`` is a month name, and ``D`` is a day without a leading zero.
    """

    def format_date(date: Column) -> Column:
        iso_parts = F.split(date.cast("string"), "-")
        parts = {field: iso_parts[index] for index, field in enumerate("ymd")}
        parts |= {
            "M": F.element_at(months, F.month(date)),
            "D": F.day(date).cast("string"),
        }
        return _replace_matches(
            value, r"\w+", F.array(*[parts[field] for field in fields])
        )

    def decode_date(digits: Column) -> Column:
        return F.date_add(epoch, (digits[0] * low_base + digits[1]).cast("int"))

    epoch = F.lit(_FIRST_DAY).cast("date")
    low_base = _DAY_BASES[1]
    months = F.lit(_MONTHS)
    year, month, day = (
        F.split(value, r"\W+")[fields.lower().index(field)] for field in "ymd"
    )
    date = F.concat_ws(
        "-", year, F.array_position(months, month) if "M" in fields else month, day
    ).try_cast("date")
    day_offset = F.datediff(date, epoch)
    permuted = permute(
        F.array(F.floor(day_offset / low_base), day_offset % low_base),
        F.lit(list(_DAY_BASES)),
    )
    return F.when(
        date.isNotNull(), bind_once(bind_once(permuted, decode_date), format_date)
    )


def _permute_alphanumeric(value: Column, permute: Permutation) -> Column:
    """Map letters to letters of the same case and digits to digits, leaving other characters unchanged."""

    def get_class_start(code: Column) -> Column:
        return (
            F.when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0"))
        )

    codes = F.transform(
        F.regexp_extract_all(value, F.lit(_ALPHANUMERIC), 0),
        lambda character: F.ascii(character),
    )
    bases = F.transform(codes, lambda code: F.when(code < ord("A"), 10).otherwise(26))
    offsets = permute(
        F.transform(codes, lambda code: code - get_class_start(code)), bases
    )
    return _replace_matches(
        value,
        _ALPHANUMERIC,
        F.zip_with(
            codes, offsets, lambda code, offset: F.char(get_class_start(code) + offset)
        ),
    )


def _permute_email(value: Column, permute: Permutation) -> Column:
    """Permute the local part of an email address, preserving the domain."""
    local_part = _permute_alphanumeric(F.substring_index(value, "@", 1), permute)
    return F.concat(local_part, F.lit("@"), F.substring_index(value, "@", -1))


def _permute_iban(value: Column, permute: Permutation) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the two check digits."""

    def update_mod97(remainder: Column, symbol: Column) -> Column:
        number = F.conv(symbol, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(account: Column) -> Column:
        symbols = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(_ALPHANUMERIC), 0
        )
        return F.format_string(
            "%s%02d%s",
            country,
            98 - F.aggregate(symbols, F.lit(0), update_mod97),
            account,
        )

    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    return F.when(
        build_iban(account) == value,
        bind_once(_permute_alphanumeric(account, permute), build_iban),
    )


def _iban_pattern() -> str:
    """Build a regex for IBANs of the correct length for their country, either compact or in groups of four."""

    def build_pattern(length: int, countries: str) -> str:
        n_groups, remainder = divmod(length - 4, 4)
        last_group = f" ?[0-9A-Z]{{{remainder}}}" if remainder else ""
        return rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]{{4}}){{{n_groups}}}{last_group}"

    return r"(?=[A-Z][A-Z]\d)(?:{})".format(
        "|".join(build_pattern(*entry) for entry in _IBAN_COUNTRIES.items())
    )


_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"[0-9A-Za-z][\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    _PiiFormat("iban", _iban_pattern(), _permute_iban),
    _PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _permute_card_number,
    ),
    _PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _permute_us_phone,
    ),
    _PiiFormat("phone", r"\+[2-9](?:[ .-]?\d){7,14}", _permute_international_phone),
    _PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _permute_ssn),
    _PiiFormat("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _permute_ipv4),
    _PiiFormat(
        "date", r"(?:19|20)\d\d[-/]\d\d[-/]\d\d", partial(_permute_date, fields="ymd")
    ),
    _PiiFormat(
        "date", r"\d\d\.\d\d\.(?:19|20)\d\d", partial(_permute_date, fields="dmy")
    ),
    _PiiFormat(
        "date", r"\d\d/\d\d/(?:19|20)\d\d", partial(_permute_date, fields="mdy")
    ),
    _PiiFormat(
        "date",
        rf"[1-9]\d? (?:{'|'.join(_MONTHS)}) (?:19|20)\d\d",
        partial(_permute_date, fields="DMy"),
    ),
    _PiiFormat(
        "date",
        rf"(?=[A-Z])(?:{'|'.join(_MONTHS)}) [1-9]\d?, (?:19|20)\d\d",
        partial(_permute_date, fields="MDy"),
    ),
)
