"""Normalize place names, personal names and email addresses."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    initcap,
    lit,
    lower,
    regexp_replace,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from cartlake.functions.names import ColumnOrName, as_column


def upper_trimmed(text: ColumnOrName) -> Column:
    """Trim spaces and convert to uppercase. Tabs and non-breaking spaces are preserved as data."""
    return upper(trim(text))


def capitalize_name(text: ColumnOrName) -> Column:
    """Convert to title case, treating spaces but not hyphens as word boundaries."""
    return initcap(text)


def email_domain(email: ColumnOrName) -> Column:
    """Return the lowercased text between the first '@' and any second one, or null without '@'."""
    email = as_column(email)
    address = substring_index(email, "@", 2)
    return when(email.contains("@"), lower(substring_index(address, "@", -1)))


def clean_email(email: ColumnOrName) -> Column:
    """Normalize the domain with `email_domain` and keep the local part. Return null without '@'."""
    return concat(substring_index(email, "@", 1), lit("@"), email_domain(email))


def is_valid_email(email: ColumnOrName) -> Column:
    """Check that the address has exactly one '@' and a non-empty local part and domain."""
    return as_column(email).rlike(r"\A[^@]+@[^@]+\z")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the characters that decompose into A-Z plus diacritics, and their base letters."""
    accented, unaccented = "", ""
    for character in map(chr, range(0x80, 0x10000)):
        base = unicodedata.normalize("NFD", character)[0]
        if base in string.ascii_uppercase:
            accented += character
            unaccented += base
    return accented, unaccented


def to_ascii_letters(upper_text: ColumnOrName) -> Column:
    """Strip accents from uppercase text, then remove all characters outside A-Z."""
    return regexp_replace(
        translate(upper_text, *_build_accent_mapping()), "[^A-Z]+", ""
    )
