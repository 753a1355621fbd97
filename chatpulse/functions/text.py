"""Text decoding for broker payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT = "�"


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subsequence with U+FFFD.

    A plain cast to string keeps invalid bytes in place, which later breaks
    Python workers and JSON parsing; ``make_valid_utf8`` applies the Unicode
    standard's recommended substitution. Null stays null, empty stays empty.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null input)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def count_replacements(raw_text: Column) -> Column:
    """Number of U+FFFD characters the repair of ``raw_text`` (an unrepaired cast) adds.

    U+FFFD characters already present as valid bytes are first swapped for
    NUL (a byte-level replace, so invalid bytes stay as they are and no
    invalid run is merged with its neighbours); what remains to count after
    the repair are the substitutions.
    """
    masked = F.make_valid_utf8(F.replace(raw_text, F.lit(REPLACEMENT), F.lit("\u0000")))
    return (F.length(masked) - F.length(F.replace(masked, F.lit(REPLACEMENT), F.lit("")))).cast("int")


def parse_whole_json(text: Column) -> Column:
    """A JSON text as a variant, null unless the whole text is one JSON value.

    The parser stops after the first value. Text behind it shows when the same
    text is read as the only element of an array and as a field of an object.
    """
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when((F.size(alone) == 1) & field.isNotNull(), F.try_parse_json(text))
