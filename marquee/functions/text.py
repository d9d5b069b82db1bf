"""Text rendering of values for documents, prompts and responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
NO_OVERVIEW = "No overview available"


def _expand_scientific(s: Column) -> Column:
    """``[-]d[.ddd]e[+-]XX`` text as a plain decimal with at least one fractional digit."""
    neg = s.startswith("-")
    body = F.when(neg, F.substr(s, F.lit(2))).otherwise(s)
    mantissa = F.substring_index(body, "e", 1)
    exp = F.substring_index(body, "e", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "(?<=.)0+$", "")
    n = F.length(digits)
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    split = F.concat(F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2))
    expanded = F.when(exp < 0, below_one).when(n <= exp + 1, whole).otherwise(split)
    return F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), expanded)


def float_text(value: Column) -> Column:
    """Shortest decimal text of the single-precision value, with at least one
    fractional digit: 8.5, 50.0, 8.2, 0.0005, 12345678.0. Null stays null.

    The JVM prints plain shortest digits for values from 1e-3 to below 1e7.
    Outside that range it switches to scientific notation (and on older JVMs
    may print a digit too many), so only there the shortest mantissa that
    reads back as the same float is searched among ``%.0e`` .. ``%.8e`` and
    its decimal point moved into place. That rare path runs inside
    higher-order functions, keeping the common path in generated code.
    """
    f = value.cast("float")
    plain = f.cast("string")
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(8)),
        lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), f),
    )
    shortest = F.get(F.filter(candidates, lambda c: c.cast("float") == f), 0)
    expanded = F.get(F.transform(F.array(shortest), _expand_scientific), 0)
    return F.when(plain.contains("E"), expanded).otherwise(plain)


def number_or_unknown(value: Column) -> Column:
    """``float_text`` with null printed as ``unknown``."""
    return F.coalesce(float_text(value), F.lit(UNKNOWN))


def text_or_unknown(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(UNKNOWN))


def overview_text(overview: Column) -> Column:
    """The overview, or ``No overview available`` when it is null or empty."""
    return F.coalesce(F.nullif(overview, F.lit("")), F.lit(NO_OVERVIEW))


def iso_date(value: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(value, "yyyy-MM-dd")
