"""Column helpers for the text rules shared by every job.

All helpers build JVM-side expressions without Python, and work both on plain
columns and on lambda variables of higher-order functions such as ``F.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point,
# optional exponent.  Checked before any cast so that Spark's lenient casts
# ('1d', '0x1p3', 'NaN', 'Infinity') never turn into numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An optionally negative decimal with at most one point and no exponent,
# the only shape the keep-digits price rule accepts.
SIGNED_DECIMAL_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_LINE_BREAK_RUN = r"(?U)\s*[\r\n]\s*"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def finite(x: Column) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def num(c: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """Read text as a double when it is a plain decimal number, else null."""
    c = col(c)
    return F.when(c.rlike(pattern), finite(c.try_cast("double")))


def nan_to_null(c: Column | str) -> Column:
    """Stored doubles may hold NaN, which Spark orders above every number."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def label_name(c: Column | str) -> Column:
    """Name part of a commodity label: the text before the first line break, stripped."""
    return strip(F.split(col(c), _LINE_BREAK_RUN, 2).getItem(0))


def label_unit(c: Column | str) -> Column:
    """Unit part of a commodity label: the text after the first line-break run.

    Null when the label has no line break or nothing follows it.  Case is
    kept, since 'USd' (cents) and 'USD' (dollars) differ.
    """
    parts = F.split(col(c), _LINE_BREAK_RUN, 2)
    unit = strip(F.get(parts, 1))
    return F.when(unit != "", unit)


def name_key(c: Column | str) -> Column:
    """Lower-cased name part of a label, the key commodities are matched on."""
    return F.lower(label_name(c))


def normalize_name(c: Column, spell_percent: bool = True) -> Column:
    """Column-name rule: strip, spaces to '_', optionally '%' to 'percent', lower-case."""
    out = F.replace(strip(c), F.lit(" "), F.lit("_"))
    if spell_percent:
        out = F.replace(out, F.lit("%"), F.lit("percent"))
    return F.lower(out)


def normalize_names(c: Column | str, spell_percent: bool = True) -> Column:
    return F.transform(col(c), lambda h: normalize_name(h, spell_percent))


def first_pos(flags: Column) -> Column:
    """0-based position of the first true element of a boolean array, else null."""
    return let(F.array_position(flags, True), lambda p: F.when(p > 0, (p - 1).cast("int")))


def last_pos(flags: Column) -> Column:
    """0-based position of the last true element of a boolean array, else null."""
    return let(
        F.struct(F.array_position(F.reverse(flags), True).alias("p"), F.size(flags).alias("n")),
        lambda v: F.when(v["p"] > 0, (v["n"] - v["p"]).cast("int")),
    )


def indexes(n: Column) -> Column:
    """[0, 1, ..., n-1], empty for n <= 0 (``sequence(0, -1)`` would count down)."""
    return F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def contains_any(c: Column, needles: list[str]) -> Column:
    out = F.lit(False)
    for n in needles:
        out = out | c.contains(n)
    return out


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column -> Column function).

    Binding through a one-element ``transform`` keeps a large intermediate
    from being copied into every expression that uses it, for instance when
    a filter is pushed below the projection that defines it.
    """
    return F.get(F.transform(F.array(value), body), 0)
