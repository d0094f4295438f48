"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL value, so NULL keys still hash to one value;
# this is the placeholder used by the common surrogate-key macro for SQL builds.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values as text, joined by ``-``.

    For one non-NULL value this is ``md5(value as text)``: customer 1 gives
    ``c4ca4238a0b923820dcc509a6f75849b``.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PLACEHOLDER))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
