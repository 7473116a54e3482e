"""String functions for parsing numbers from page text and for URL encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    url_encode,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def parse_decimal(text: Column) -> Column:
    """Parse a plain ASCII decimal, ignoring surrounding whitespace. Return null for anything else, such as `NaN`."""
    number = regexp_extract(
        trim_white_space(text), r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z", 0
    )
    return number.try_cast("double")


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]", "")


def extract_first_year(text: Column, default: int) -> Column:
    """Parse the first four consecutive digits as a year. Return `default` if there is no match or it is 0000."""
    year = regexp_extract(text, "[0-9]{4}", 0).try_cast("int")
    return coalesce(nullif(year, lit(0)), lit(default))


def remove_footnotes(text: Column) -> Column:
    """Remove footnote markers such as `[2]`."""
    return regexp_replace(text, r"\[[^\]]*\]", "")


def to_millions(count: Column) -> Column:
    """Convert a count to millions with two decimal places, or null if it overflows decimal(10,2).

    Historical data was scaled as a double and rounded half to even, so 1,015,000 is stored as 1.01.
    Decimal rounding would give 1.02 and report a spurious change.
    """
    return (rint(count / 1e6 * 100) / 100).try_cast("decimal(10,2)")


def percent_encode(text: Column) -> Column:
    """Percent-encode all but RFC 3986 unreserved characters, fixing the three cases where form encoding differs."""
    encoded = url_encode(text)
    for form_encoded, path_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace(encoded, lit(form_encoded), lit(path_encoded))
    return encoded
