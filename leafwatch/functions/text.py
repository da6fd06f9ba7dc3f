"""Text expressions: device labels, address forms and zone tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sighted sensor address: six two-digit lower-case hex groups joined by
# colons.  \A and \z anchor at the very ends (Java's $ would accept a final
# line break).
ADDRESS_PATTERN = r"\A[0-9a-f]{2}(:[0-9a-f]{2}){5}\z"

# A decimal number as typed in a zone list: optional sign, digits, optional
# fraction or exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def normalized_address(address: Column) -> Column:
    """Trimmed, lower-cased, with '-' written as ':'."""
    return F.lower(F.regexp_replace(strip_whitespace(address), "-", ":"))


def device_label(location: Column, plant: Column, device: Column) -> Column:
    """``location - plant (device)``; a null part prints as ``null``."""
    return F.format_string("%s - %s (%s)", location, plant, device)


def zone_number(token: Column) -> Column:
    """The zone a comma-list token selects, or null when it selects none.

    The token is trimmed; an empty token is zone 0 (as unary plus reads it); a
    decimal number whose value is a whole number in INT range is that zone
    (so '+7' and '7.0' are 7); anything else, such as 'x' or '0x1f', is none.
    """
    t = strip_whitespace(token)
    as_double = t.try_cast("double")
    as_int = as_double.try_cast("int")
    whole = t.rlike(DECIMAL_PATTERN) & (as_int.cast("double") == as_double)
    return F.when(t == "", F.lit(0)).when(whole, as_int)


def zone_list_text(zones: Column) -> Column:
    """The parsed zone list as the collector prints it: numbers joined by commas, junk as NaN."""
    tokens = F.split(zones, ",", -1)
    return F.array_join(F.transform(tokens, lambda t: F.coalesce(
        zone_number(t).cast("string"), F.lit("NaN"))), ",")
