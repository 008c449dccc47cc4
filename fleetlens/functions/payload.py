"""Payload field extraction and numeric grammars, as Spark column expressions.

The extractor is a lenient pair matcher, not a JSON parser: it finds
`"key": value` pairs anywhere in the text, a value ending at the first comma,
quote or closing brace.  The last match of a key wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import col

# The lenient pair pattern: group 1 is the key, group 2 the value.
PAIR_PATTERN = r'"(\w+)"\s*:\s*"?([^,"}]+)"?'

# Payload field names and the column each is extracted into.
PAYLOAD_FIELDS = {"customerId": "customer_id", "deviceId": "device_id",
                  "ts": "ts_text", "reading": "reading_text"}

# Characters at or below U+0020 count as blank and are stripped around numbers.
_LOW = r"[\x00-\x20]"

# A signed 64-bit decimal integer: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A floating literal: decimal or hexadecimal significand (hex needs a binary
# exponent), optional d/D/f/F suffix; or NaN / Infinity with an optional sign.
FLOAT_PATTERN = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$"
)


def pair_keys(body: str | Column = "body") -> Column:
    return F.regexp_extract_all(col(body), F.lit(PAIR_PATTERN), 1)


def pair_values(body: str | Column = "body") -> Column:
    return F.regexp_extract_all(col(body), F.lit(PAIR_PATTERN), 2)


def last_value(keys: Column, values: Column, name: str) -> Column:
    """Value of the last pair whose key is exactly `name`, or null."""
    pos = F.array_position(F.reverse(keys), F.lit(name))
    return F.when(pos > 0, F.element_at(values, -pos.cast("int")))


def is_blank(c: str | Column) -> Column:
    """Null, or only characters at or below U+0020."""
    x = col(c)
    return x.isNull() | ~x.rlike(r"[^\x00-\x20]")


def strip_low(c: str | Column) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col(c), rf"^{_LOW}+|{_LOW}+$", "")


def parse_long(c: str | Column) -> Column:
    """The stripped text as a 64-bit integer, or null if it is not a plain decimal integer."""
    s = strip_low(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def parse_double(c: str | Column) -> Column:
    """The stripped text as a double, or null if it is not a floating literal."""
    s = strip_low(c)
    return F.when(s.rlike(FLOAT_PATTERN), s.try_cast("double"))
