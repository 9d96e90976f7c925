"""Checksum and range validators that filter false positives from identifier matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Luhn lookup table: maps each digit to the digit sum of its double.
DIGITS = "0123456789"
DOUBLED_DIGITS = "0246813579"


def is_card_number(match: Column) -> Column:
    """Return whether ``match`` has 13 to 19 digits that pass the Luhn check."""

    def luhn_value(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, DIGITS, DOUBLED_DIGITS)
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = _extract_digits(match)
    luhn_values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    checksum = F.aggregate(luhn_values, F.lit(0), lambda acc, x: acc + x)
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def is_iban(match: Column) -> Column:
    """Return whether ``match`` has 15 to 34 characters that pass the ISO 13616 mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.when(F.length(compact).between(15, 34), remainder == 1).otherwise(False)


def is_ip_address(match: Column) -> Column:
    """Return whether every octet of ``match`` is at most 255."""
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def is_phone_number(match: Column) -> Column:
    """Return whether ``match`` has 9 to 15 digits."""
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Return whether the area, group and serial numbers of ``match`` are valid for a US SSN."""
    return ~match.rlike(r"^(?:000|666|9)|-00-|-0000$")


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")
