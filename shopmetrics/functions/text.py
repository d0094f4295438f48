"""Text cleaning expressions used by staging."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type spellings mapped to the funnel's canonical names; the canonical
# names map to themselves.
EVENT_TYPE_SYNONYMS: dict[str, str] = {
    "pageview": "page_view",
    "page_view": "page_view",
    "addtocart": "add_to_cart",
    "add_to_cart": "add_to_cart",
    "checkout": "checkout",
    "purchase": "purchase",
}

# Funnel stages in order.
FUNNEL_STAGES: tuple[str, ...] = ("page_view", "add_to_cart", "checkout", "purchase")

# Runs of letters or digits, and runs of everything else.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col: Column | str, case: str | None = None) -> Column:
    """Trim spaces, then optionally lower- or upper-case."""
    c = F.trim(_as_column(col))
    if case == "lower":
        return F.lower(c)
    if case == "upper":
        return F.upper(c)
    if case is None:
        return c
    raise ValueError(f"unknown case: {case}")


def title_case(col: Column | str, trim: bool = True) -> Column:
    """Capitalise each run of letters or digits and lower-case the rest.

    A word starts after any character that is not a letter or digit, so
    ``SAINT-MARBRÜCK`` becomes ``Saint-Marbrück`` and ``page_view`` becomes
    ``Page_View``.
    """
    c = _as_column(col)
    if trim:
        c = F.trim(c)
    parts = F.regexp_extract_all(c, F.lit(_WORD_OR_GAP), 0)
    joined = F.array_join(F.transform(parts, lambda p: F.initcap(p)), "")
    return F.when(c.isNotNull(), joined)


def fill_blank(col: Column | str, default: str | None = None) -> Column:
    """Trimmed text; blank or NULL becomes ``default`` (NULL by default)."""
    blank_to_null = F.nullif(F.trim(_as_column(col)), F.lit(""))
    if default is None:
        return blank_to_null
    return F.coalesce(blank_to_null, F.lit(default))


def null_sentinel(col: Column | str, sentinel: object = 0) -> Column:
    """NULL where the value equals ``sentinel``."""
    return F.nullif(_as_column(col), F.lit(sentinel))


def canonicalize_enum(
    col: Column | str, synonyms: Mapping[str, str] = EVENT_TYPE_SYNONYMS
) -> tuple[Column, Column]:
    """Map known spellings to canonical values; flag the rest.

    Returns ``(value, is_canonical)``. Unknown values pass through unchanged
    with ``is_canonical`` FALSE; NULL gives NULL for both.
    """
    c = _as_column(col)
    lookup = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
    value = F.coalesce(F.try_element_at(lookup, c), c)
    return value, c.isin(list(synonyms))
