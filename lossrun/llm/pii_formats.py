"""PII formats and their rules for matching, validation, encoding and decoding.

A format encodes a value as mixed-radix symbols and decodes replacement symbols back into the
original layout. Any in-range symbols decode to a valid value with the same layout. Encoding ignores
separators, so ``4111 1111 1111 1111`` and ``4111111111111111`` map to the same digits.
"""

import string
from datetime import date
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for config keys whose values are secrets.
SECRET_NAMES = "(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)"
# Access key and token prefixes of some well-known services.
KEY_PREFIXES = "AKIA|ASIA|gh[pousr]_|sk_live_|xox[abps]-"
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


class PiiFormat:
    """Base PII format. By default, the digits after the prefix matching ``kept`` are permuted."""

    kind: ClassVar[str]
    pattern: ClassVar[str]
    kept: ClassVar[str] = ""

    def is_valid(self, value: Column) -> Column:
        """Return whether a value matching ``pattern`` passes this format's validation."""
        return F.lit(True)

    def encode(self, value: Column) -> tuple[Column, Column]:
        """Return the value's symbols and their radices."""
        digits = _extract_digits(self._free_part(value))
        return digits, F.array_repeat(F.lit(10), F.size(digits))

    def decode(self, value: Column, symbols: Column) -> Column:
        """Format ``symbols`` using the layout of ``value``."""
        replaced = _replace_matches(
            self._free_part(value), r"\d", symbols.cast("array<string>")
        )
        return F.concat(self._kept_part(value), replaced)

    def tweak(self, value: Column) -> Column:
        """Return the tweak that selects the permutation. It must depend only on preserved parts."""
        return F.lit(self.kind)

    def _kept_part(self, value: Column) -> Column:
        return F.regexp_extract(value, f"^(?:{self.kept})", 0)

    def _free_part(self, value: Column) -> Column:
        return F.regexp_replace(value, f"^(?:{self.kept})", "")


class PaymentCard(PiiFormat):
    """A payment card number that passes the Luhn check. The leading network digit is preserved."""

    kind = "card"
    pattern = (
        r"[2-9]\d{12,18}|[2-9]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    )
    kept = r"\d"

    def is_valid(self, value):
        return _luhn_sum(value) % 10 == 0

    def encode(self, value):
        return super().encode(_drop_last_char(value))

    def decode(self, value, symbols):
        payload = super().decode(_drop_last_char(value), symbols)
        return F.concat(
            payload,
            F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )


class Iban(PiiFormat):
    """An IBAN that passes the mod-97 check. Letters are preserved."""

    kind = "iban"
    pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)"
    kept = r"[A-Z]{2}\d\d"

    def is_valid(self, value):
        return F.substring(value, 3, 2) == self._check_digits(value)

    def decode(self, value, symbols):
        decoded = super().decode(value, symbols)
        return F.overlay(decoded, self._check_digits(decoded), 3, 2)

    def _check_digits(self, value: Column) -> Column:
        rearranged = F.concat(
            self._free_part(value), F.substring(value, 1, 2), F.lit("00")
        )
        numbers = F.transform(
            _find_all(rearranged, r"\w"), lambda c: F.conv(c, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.lpad((98 - remainder).cast("string"), 2, "0")


class NorthAmericanPhone(PiiFormat):
    """A ten-digit phone number in 3-3-4 format. Separators may be omitted after ``+1``."""

    kind = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
    kept = r"\+?1(?=(?:\D*\d){10})|"


class InternationalPhone(PiiFormat):
    """A plus sign and 9 to 15 digits. Preserves the country code, or else the first two digits."""

    kind = "phone"
    pattern = r"\+[2-9]\d{8,14}|\+[2-9]\d{0,2}[ -](?:\(\d{1,2}\) ?)?\d(?:[ -]?\d){6,11}"
    kept = r"\+\d{1,3}(?=[ -])|\+\d\d"


class SocialSecurityNumber(PiiFormat):
    """A US SSN with area 001-899 (excluding 666), group 01-99 and serial 0001-9999."""

    kind = "ssn"
    pattern = r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"

    def encode(self, value):
        area, group, serial = (F.split(value, "-")[i].cast("int") - 1 for i in range(3))
        return F.array(area - (area > 665).cast("int"), group, serial), F.lit(
            [898, 99, 9999]
        )

    def decode(self, value, symbols):
        area, group, serial = (symbols[i] + 1 for i in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area > 665).cast("int"), group, serial
        )


class IpAddress(PiiFormat):
    """An IPv4 address. The number of digits in each octet is preserved."""

    kind = "ip"
    pattern = r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

    def encode(self, value):
        octets = F.split(value, r"\.")
        symbols = F.transform(
            octets, lambda octet: octet.cast("int") - self._lowest(octet)
        )
        radices = F.lit([10, 90, 156])
        return symbols, F.transform(
            octets, lambda octet: F.element_at(radices, F.length(octet))
        )

    def decode(self, value, symbols):
        octets = F.zip_with(
            F.split(value, r"\."), symbols, lambda octet, n: self._lowest(octet) + n
        )
        return F.array_join(octets.cast("array<string>"), ".")

    def _lowest(self, octet: Column) -> Column:
        return F.element_at(F.lit([0, 10, 100]), F.length(octet))


class Date(PiiFormat):
    """A valid date from 1900 to April 2100. It maps to the same pseudonym date in every layout.

    Slash-separated dates are parsed month first, and dot-separated dates day first.
    """

    kind = "date"
    layouts: ClassVar[dict[str, str]] = {
        "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
        "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
        "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
        "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
        "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
        "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
        "MMMM d, yyyy": rf"(?:{MONTHS}) \d\d?, \d{{4}}",
        "d MMMM yyyy": rf"\d\d? (?:{MONTHS}) \d{{4}}",
    }
    pattern = "|".join(layouts.values())
    first_day, radices = date(1900, 1, 1), (270, 271)

    def is_valid(self, value):
        return self._day_number(value).between(0, self.radices[0] * self.radices[1] - 1)

    def encode(self, value):
        days = self._day_number(value)
        radix = self.radices[1]
        return F.array((days / radix).cast("int"), days % radix), F.lit(
            list(self.radices)
        )

    def decode(self, value, symbols):
        new_date = F.date_add(
            F.lit(self.first_day), symbols[0] * self.radices[1] + symbols[1]
        )
        formatted = (
            F.when(value.rlike(f"^{pattern}$"), F.date_format(new_date, layout))
            for layout, pattern in self.layouts.items()
        )
        return F.coalesce(*formatted)

    def _day_number(self, value: Column) -> Column:
        """Return the number of days since ``first_day``, or null for an invalid date."""
        first, second, third = (F.get(_find_all(value, r"\d+"), i) for i in range(3))
        month = F.array_position(
            F.lit(MONTHS.split("|")), F.regexp_extract(value, MONTHS, 0)
        )
        year_first = (
            F.when(month > 0, F.concat_ws("-", second, month, first))
            .when(F.length(first) == 4, F.concat_ws("-", first, second, third))
            .when(value.contains("/"), F.concat_ws("-", third, first, second))
            .otherwise(F.concat_ws("-", third, second, first))
        )
        return F.datediff(year_first.try_cast("date"), F.lit(self.first_day))


class _Alphanumeric(PiiFormat):
    """Letters and digits are permuted within their alphabets, so hexadecimal stays hexadecimal."""

    alphabets: ClassVar[tuple[str, ...]] = (
        string.digits,
        string.ascii_lowercase[:6],
        string.ascii_lowercase[6:],
        string.ascii_uppercase[:6],
        string.ascii_uppercase[6:],
    )
    free: ClassVar[str] = "[A-Za-z0-9]"

    def encode(self, value):
        chars = _find_all(self._free_part(value), self.free)
        symbols = F.transform(chars, lambda c: F.ascii(c) - F.ascii(self._alphabet(c)))
        return symbols, F.transform(chars, lambda c: F.length(self._alphabet(c)))

    def decode(self, value, symbols):
        chars = _find_all(self._free_part(value), self.free)
        new_chars = F.zip_with(
            chars, symbols, lambda c, n: F.char(F.ascii(self._alphabet(c)) + n)
        )
        return F.concat(
            self._kept_part(value),
            _replace_matches(self._free_part(value), self.free, new_chars),
        )

    def _alphabet(self, character: Column) -> Column:
        return F.coalesce(
            *(F.when(character.between(a[0], a[-1]), a) for a in self.alphabets)
        )


class Email(_Alphanumeric):
    """An email address. The local part is permuted regardless of case; the domain is preserved."""

    kind = "email"
    pattern = r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
    alphabets = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    free = "[A-Za-z0-9](?=.*@)"

    def tweak(self, value):
        return F.lower(F.regexp_extract(value, "@.*", 0))


class Ipv6Address(_Alphanumeric):
    """An IPv6 address with all eight groups, or a public address compressed with ``::``."""

    kind = "ip"
    pattern = (
        r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4}){7}"
        r"|\d\p{XDigit}{3}(?::\p{XDigit}{1,4}){0,5}:(?::\p{XDigit}{1,4}){1,6}"
    )


class MacAddress(_Alphanumeric):
    """A MAC address written as six colon-separated pairs of hexadecimal digits."""

    kind = "mac"
    pattern = r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"


class AccessKey(_Alphanumeric):
    """An access key with a well-known prefix. The prefix is preserved."""

    kind = "secret"
    pattern = rf"(?:{KEY_PREFIXES})[A-Za-z\d][A-Za-z\d-]{{14,}}[A-Za-z\d]"
    kept = KEY_PREFIXES


class AssignedSecret(_Alphanumeric):
    """A secret in an assignment such as ``password=...``. Values after a colon must be quoted."""

    kind = "secret"
    kept = rf"""{SECRET_NAMES}["']? ?(?:= ?["']?|: ?["'])"""
    pattern = rf"{kept}[\w+/!#$%*-]{{6,}}+"


# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    AssignedSecret(),
    Email(),
    AccessKey(),
    Iban(),
    PaymentCard(),
    NorthAmericanPhone(),
    InternationalPhone(),
    SocialSecurityNumber(),
    IpAddress(),
    Ipv6Address(),
    MacAddress(),
    Date(),
)


def interleave(segments: Column, values: Column) -> Column:
    """Concatenate ``segments[0]``, ``values[0]``, ``segments[1]`` and so on into one string."""
    return F.array_join(
        F.zip_with(segments, values, lambda segment, x: F.concat_ws("", segment, x)), ""
    )


def _find_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _find_all(value, r"\d").cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    return interleave(F.split(value, pattern), replacements)


def _drop_last_char(value: Column) -> Column:
    return F.left(value, F.length(value) - 1)


def _luhn_sum(value: Column) -> Column:
    """Return the Luhn sum, where every second digit from the right is doubled and digit-summed."""
    weighted = F.transform(
        F.reverse(_extract_digits(value)),
        lambda digit, i: F.when((i % 2 == 0) | (digit == 9), digit).otherwise(
            digit * 2 % 9
        ),
    )
    return F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit)
