"""Value parsing and the two cleaning profiles.

The *package* profile drops rows without a commodity, keeps only positive
prices, clamps changes to [-100%, +100%] and fills unknown capture times
with a clock.  The *script* profile first fills every missing cell with
'0', parses plain numbers only and keeps every value it can read.

Parsers are Column functions; ``quote_columns`` turns a row's cells plus
its table's names and roles into the typed quote columns, and ``dedup``
removes rows equal after parsing with one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemill.functions.text import SIGNED_DECIMAL_PATTERN, col, num, strip

EXTRA_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)

_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$"
_DAY_FIRST_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def price_package(text: Column | str) -> Column:
    """Keep digits, points and minus signs, then read an optionally negative decimal."""
    kept = F.regexp_replace(col(text), r"[^0-9.\-]", "")
    return num(kept, SIGNED_DECIMAL_PATTERN)


def price_script(text: Column | str) -> Column:
    """Remove commas, strip, read a plain decimal; null text counts as '0'."""
    t = col(text)
    return F.when(t.isNull(), F.lit(0.0)).otherwise(num(strip(F.replace(t, F.lit(","), F.lit("")))))


def positive(price: Column) -> Column:
    """Prices that are zero or negative become null; the row stays."""
    return F.when(price > 0, price)


def change_package(text: Column | str) -> Column:
    """Remove '%' and ',', strip, read a decimal and divide by 100; null stays null."""
    t = F.translate(col(text), "%,", "")
    return num(strip(t)) / 100


def change_script(text: Column | str) -> Column:
    """Remove '%', strip, read a decimal and divide by 100; null text gives 0."""
    t = col(text)
    return F.when(t.isNull(), F.lit(0.0)).otherwise(
        num(strip(F.replace(t, F.lit("%"), F.lit("")))) / 100
    )


def clamp(change: Column) -> Column:
    """Missing change is no change; limit to [-1, 1] (coalesce first: least/greatest skip nulls)."""
    return F.least(F.greatest(F.coalesce(change, F.lit(0.0)), F.lit(-1.0)), F.lit(1.0))


def capture_time(text: Column | str) -> Column:
    """Capture-time text as a timestamp without zone shift, null when unreadable.

    Accepts 'yyyy-MM-dd HH:mm:ss' with an optional 1-6 digit fraction, 'T'
    instead of the space and a trailing 'Z', and day-first 'dd/MM/yyyy HH:mm'.
    """
    s = strip(col(text))
    iso = F.regexp_replace(F.regexp_replace(s, "Z$", ""), "T", " ")
    dmy = F.concat(
        F.substring(s, 7, 4), F.lit("-"), F.substring(s, 4, 2), F.lit("-"),
        F.substring(s, 1, 2), F.lit(" "), F.substring(s, 12, 5), F.lit(":00"),
    )
    return (
        F.when(s.rlike(_ISO_TIME), iso.try_cast("timestamp_ntz"))
        .when(s.rlike(_DAY_FIRST_TIME), dmy.try_cast("timestamp_ntz"))
        .cast("timestamp_ntz")
    )


def clock(now) -> Column:
    """The clock used for unreadable capture times: a given value or the query start time."""
    if now is None:
        return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")
    return F.lit(now).cast("timestamp_ntz")


def whole_second(ts: Column | str) -> Column:
    return F.date_trunc("second", col(ts)).cast("timestamp_ntz")


def extras(cells: Column, names: Column, roles: Column) -> Column:
    """Every non-role column in order as (name, cell text), null for missing cells."""
    role_pos = [roles["commodity_pos"], roles["price_pos"], roles["change_pos"]]

    def is_role(i: Column) -> Column:
        out = F.lit(False)
        for p in role_pos:
            out = out | F.coalesce(i == p, F.lit(False))
        return out

    pairs = F.transform(
        names, lambda n, i: F.struct(n.alias("name"), F.get(cells, i).alias("value"), i.alias("i"))
    )
    kept = F.filter(pairs, lambda s: ~is_role(s["i"]))
    return F.transform(kept, lambda s: F.struct(s["name"].alias("name"), s["value"].alias("value")))


def cell_at(cells: Column, pos: Column) -> Column:
    return F.when(pos.isNotNull(), F.get(cells, pos))


def package_quote(cells: Column, names: Column, roles: Column) -> dict[str, Column]:
    """Typed quote columns by the package rules (missing roles are null)."""
    return {
        "commodity": cell_at(cells, roles["commodity_pos"]),
        "price": positive(price_package(cell_at(cells, roles["price_pos"]))),
        "change": clamp(change_package(cell_at(cells, roles["change_pos"]))),
        "extras": extras(cells, names, roles),
    }


def fill_zero(cells: Column) -> Column:
    return F.transform(cells, lambda c: F.coalesce(c, F.lit("0")))


def script_quote(filled: Column, names: Column, roles: Column) -> dict[str, Column]:
    """Typed quote columns by the script rules, over cells already filled with '0'.

    Missing price or change columns give 0.
    """
    return {
        "commodity": cell_at(filled, roles["commodity_pos"]),
        "price": F.when(roles["price_pos"].isNull(), F.lit(0.0)).otherwise(
            price_script(cell_at(filled, roles["price_pos"]))
        ),
        "change": F.when(roles["change_pos"].isNull(), F.lit(0.0)).otherwise(
            change_script(cell_at(filled, roles["change_pos"]))
        ),
        "extras": extras(filled, names, roles),
    }


QUOTE_VALUE_COLUMNS = ["commodity", "price", "change", "timestamp", "extras"]


def dedup(df: DataFrame, keys: list[str], values: list[str] = QUOTE_VALUE_COLUMNS) -> DataFrame:
    """Rows of one table equal in every value column count once, keeping the smallest row_idx.

    A grouped aggregate rather than a window: it combines map-side, so a
    table with many repeated rows never lands whole in one task, and nulls
    group together as equal.  Whole copies of an input record (same keys,
    same row_idx) collapse in the same step.
    """
    other = [c for c in df.columns if c not in keys and c not in values and c != "row_idx"]
    aggs = [F.min("row_idx").alias("row_idx")] + [F.first(c).alias(c) for c in other]
    return df.groupBy(*keys, *values).agg(*aggs)


def dedup_array(items: Column, key_fields: list[str], order_field: str = "row_idx") -> Column:
    """Array form of ``dedup`` for rows that already sit in one array (one page's table).

    Sorts by (key, order), keeps each key's first element, then restores
    the original order: O(n log n) per table and no shuffle.
    """
    from quotemill.functions.text import let

    keyed = F.transform(
        items,
        lambda x: F.struct(
            F.struct(*[x[k].alias(k) for k in key_fields]).alias("k"),
            x[order_field].alias("o"),
            x.alias("v"),
        ),
    )

    def first_of_key(s: Column) -> Column:
        kept = F.filter(s, lambda x, i: (i == 0) | ~x["k"].eqNullSafe(F.get(s, i - 1)["k"]))
        back = F.array_sort(F.transform(kept, lambda x: F.struct(x["o"].alias("o"), x["v"].alias("v"))))
        return F.transform(back, lambda x: x["v"])

    return let(F.array_sort(keyed), first_of_key)
