"""Query-string parsing for logged API requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_param(query_string: Column, name: str) -> Column:
    """Raw (still encoded) value of the first ``name`` parameter, or null.

    Parameters are split on ``&``; a parameter's name is the text before its
    first ``=``, and a parameter without ``=`` has an empty value.
    """
    params = F.split(query_string, "&")
    hit = F.get(F.filter(params, lambda p: F.substring_index(p, "=", 1) == F.lit(name)), 0)
    return F.when(
        hit.isNotNull(),
        F.when(hit.contains("="), F.substr(hit, F.instr(hit, "=") + 1)).otherwise(F.lit("")),
    )


def form_decode(raw: Column) -> Column:
    """``+`` as space and ``%XX`` as UTF-8 bytes; null when an escape is malformed."""
    malformed = raw.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(~malformed, F.try_url_decode(raw))
