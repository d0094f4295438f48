"""Strict JSON parsing of text lines into variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around a line: space, tab, LF, CR, FF, VT.
_WHITE = " \t\n\r\f\u000b"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_white(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, CR included)."""
    return F.trim(_as_column(col), F.lit(_WHITE))


def parse_json_strict(col: Column | str) -> Column:
    """Parse text holding exactly one JSON value; NULL otherwise.

    The value must be followed by nothing but white space: ``{"a":1} x`` is
    rejected although a plain ``try_parse_json`` accepts it. As the only element
    of an array the text must count as one; text that closes the array itself
    (``1] x``) must also hold as the only field of an object. Counting builds no
    variant, so a line is turned into one once. Repeated keys keep the last
    value when ``spark.sql.variant.allowDuplicateKeys`` is on.
    """
    text = strip_white(col)
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    one_field = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return F.when(one_element & (~F.contains(text, F.lit("]")) | one_field), F.try_parse_json(text))


def json_text(variant: Column | str, path: str) -> Column:
    """A field of a variant as text, as ``payload ->> 'key'`` gives it.

    Strings come back unquoted, numbers and booleans as their JSON text, JSON
    null and missing keys as NULL.
    """
    return F.try_variant_get(_as_column(variant), path, "string")
