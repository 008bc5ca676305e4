"""JSON text to and from string arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.text import col_of


# One array without nested ones, from the first to the last character that is not white space.
FLAT_ARRAY_RE = r'''^\s*\[(?:[^\[\]"]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+\]\s*\z'''


def decode_string_array(c: Column | str) -> Column:
    """Parse JSON array text into ``array<string>``; malformed text gives NULL.

    Text after the array and single-quoted strings count as malformed.
    """
    c = col_of(c)
    return F.when(c.rlike(FLAT_ARRAY_RE), F.from_json(c, "array<string>", {"allowSingleQuotes": "false"}))


def encode_string_array(c: Column | str) -> Column:
    """Compact JSON text of an array, non-ASCII kept as is; NULL or empty gives NULL."""
    c = col_of(c)
    return F.when(F.size(c) > 0, F.to_json(c))


def is_string_array_json(c: Column | str) -> Column:
    """True when the text is a JSON array whose elements are all strings ([] included).

    NULL text gives NULL. Numbers, nested values and JSON nulls are not strings.
    """
    c = col_of(c)
    shape = F.schema_of_variant(F.try_parse_json(c))
    parsed = decode_string_array(c)
    all_strings = (shape == F.lit("ARRAY<STRING>")) & ~F.exists(parsed, lambda x: x.isNull())
    empty = (shape == F.lit("ARRAY<VOID>")) & (F.size(parsed) == 0)
    return F.when(c.isNotNull(), F.coalesce(all_strings | empty, F.lit(False)))
