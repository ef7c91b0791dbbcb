"""Column expressions that validate candidate matches from the ``pii`` patterns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check that a digit string has a valid Luhn (mod 10) checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def mod_97(characters: Column) -> Column:
    """Compute an uppercase alphanumeric string modulo 97, mapping A-Z to 10-35 (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(characters, ""), F.lit(0), update_remainder)


def is_card_number(match: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(match)
    return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(
        False
    )


def is_iban(match: Column) -> Column:
    """Check for 15 to 34 characters that equal 1 mod 97 after moving the first four to the end."""
    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    return F.length(compact).between(15, 34) & (mod_97(rotated) == 1)


def is_ipv4(match: Column) -> Column:
    """Check that no octet exceeds 255, allowing any number of leading zeros."""
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def is_phone_number(match: Column) -> Column:
    """Check for 9 to 15 digits; 15 is the maximum for an international number."""
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject US SSNs with an area, group or serial number that is never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def looks_random(match: Column) -> Column:
    """Check for two or more digit-to-letter transitions, typical of keys but not words or slugs."""
    return F.regexp_count(match, F.lit("[0-9][A-Za-z]")) >= 2
