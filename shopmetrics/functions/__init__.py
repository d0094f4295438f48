"""Column expressions: parsing, cleaning, keys and exact arithmetic."""

from shopmetrics.functions.json import json_text, parse_json_strict, strip_white
from shopmetrics.functions.keys import surrogate_key
from shopmetrics.functions.numbers import (
    AMOUNT,
    PRICE,
    RATE,
    is_bad_integer,
    line_total,
    parse_decimal,
    parse_integer,
    recognized_revenue,
    safe_ratio,
)
from shopmetrics.functions.text import (
    EVENT_TYPE_SYNONYMS,
    FUNNEL_STAGES,
    canonicalize_enum,
    fill_blank,
    normalize_text,
    null_sentinel,
    title_case,
)
from shopmetrics.functions.timestamps import (
    calendar_bucket,
    is_impossible_timestamp,
    minutes_between,
    month_offset,
    parse_mixed_timestamp,
)

__all__ = [
    "AMOUNT",
    "EVENT_TYPE_SYNONYMS",
    "FUNNEL_STAGES",
    "PRICE",
    "RATE",
    "calendar_bucket",
    "canonicalize_enum",
    "fill_blank",
    "is_bad_integer",
    "is_impossible_timestamp",
    "json_text",
    "line_total",
    "minutes_between",
    "month_offset",
    "normalize_text",
    "null_sentinel",
    "parse_decimal",
    "parse_integer",
    "parse_json_strict",
    "parse_mixed_timestamp",
    "recognized_revenue",
    "safe_ratio",
    "strip_white",
    "surrogate_key",
    "title_case",
]
