"""Header reconciliation, column naming and role detection on header arrays.

Every function maps array columns to array or struct columns, so the same
rules serve tables parsed from pages (one row per page) and tables of the
tabular feed (one row per data row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.text import contains_any, first_pos, indexes, last_pos, let, normalize_names

# Keyword rules for the three roles.  Package rule: the first rule a name
# meets decides its role.  Script rule: the last name matching a role wins.
PACKAGE_COMMODITY_WORDS = ["commodity", "name", "item"]
PACKAGE_PRICE_WORDS = ["price"]
PACKAGE_CHANGE_WORDS = ["change", "chg", "percent"]
SCRIPT_COMMODITY_WORDS = ["commodity", "name", "energy"]
SCRIPT_COMMODITY_NAMES = ["item", "product"]
SCRIPT_PRICE_WORDS = ["price"]
SCRIPT_CHANGE_WORDS = ["change", "chg"]
SCRIPT_CHANGE_NAMES = ["%"]

# Header words that already name the commodity column.
LABEL_WORDS = ["commodity", "name"]


def table_width(rows: Column, header_texts: Column) -> Column:
    """Largest number of cells in any data row, or the header count when there are none."""
    widest = F.aggregate(rows, F.lit(-1), lambda acc, r: F.greatest(acc, F.size(r)))
    return F.when(widest >= 0, widest).otherwise(F.size(header_texts)).cast("int")


def reconcile(header_texts: Column, width: Column) -> Column:
    """Header texts cut to ``width`` or extended with 'col_<i>' for missing positions."""
    return F.transform(
        indexes(width),
        lambda i: F.coalesce(F.get(header_texts, i), F.concat(F.lit("col_"), i.cast("string"))),
    )


def pad(cells: Column, width: Column) -> Column:
    """Cells padded with nulls (or cut) to ``width``."""
    return F.transform(indexes(width), lambda i: F.get(cells, i))


def label_first_column(headers: Column) -> Column:
    """Rename the first header to 'commodity' when none names a commodity or a name."""
    named = F.exists(headers, lambda h: contains_any(F.lower(h), LABEL_WORDS))
    return F.when(
        named | (F.size(headers) == 0), headers
    ).otherwise(F.transform(headers, lambda h, i: F.when(i == 0, F.lit("commodity")).otherwise(h)))


def package_names(headers: Column) -> Column:
    return normalize_names(headers, spell_percent=True)


def script_names(headers: Column) -> Column:
    return normalize_names(headers, spell_percent=False)


def package_roles(names: Column) -> Column:
    """struct(commodity_pos, price_pos, change_pos) by the first-match rule.

    Each name takes the first rule it meets and each role goes to its first
    position.  Without a commodity name, position 0 becomes the commodity
    and its other role passes to the next position carrying it.
    """
    role_of = F.transform(
        names,
        lambda n: F.when(contains_any(n, PACKAGE_COMMODITY_WORDS), F.lit("c"))
        .when(contains_any(n, PACKAGE_PRICE_WORDS), F.lit("p"))
        .when(contains_any(n, PACKAGE_CHANGE_WORDS), F.lit("x")),
    )

    def positions(role: Column) -> Column:
        named = first_pos(F.transform(role, lambda r: F.coalesce(r == "c", F.lit(False))))

        def with_named(named: Column) -> Column:
            fallback = named.isNull()

            def pos(code: str) -> Column:
                return first_pos(
                    F.transform(
                        role,
                        lambda r, i: F.coalesce(r == code, F.lit(False)) & ~(fallback & (i == 0)),
                    )
                )

            commodity = F.when(F.size(role) > 0, F.coalesce(named, F.lit(0)))
            return F.struct(
                commodity.cast("int").alias("commodity_pos"),
                pos("p").alias("price_pos"),
                pos("x").alias("change_pos"),
            )

        return let(named, with_named)

    return let(role_of, positions)


def script_roles(names: Column) -> Column:
    """struct(commodity_pos, price_pos, change_pos) by the last-match rule.

    A position winning several roles keeps change if it won change, else
    price; the roles it lost are null.  Without a commodity name, position 0
    is the commodity.
    """
    com = last_pos(
        F.transform(
            names,
            lambda n: contains_any(n, SCRIPT_COMMODITY_WORDS) | n.isin(SCRIPT_COMMODITY_NAMES),
        )
    )
    price = last_pos(F.transform(names, lambda n: contains_any(n, SCRIPT_PRICE_WORDS)))
    change = last_pos(
        F.transform(
            names, lambda n: contains_any(n, SCRIPT_CHANGE_WORDS) | n.isin(SCRIPT_CHANGE_NAMES)
        )
    )
    com = F.when(F.size(names) > 0, F.coalesce(com, F.lit(0)))

    def resolve(v: Column) -> Column:
        com, price, change = v["c"], v["p"], v["x"]
        com_lost = F.coalesce(com == price, F.lit(False)) | F.coalesce(com == change, F.lit(False))
        price_lost = F.coalesce(price == change, F.lit(False))
        return F.struct(
            F.when(~com_lost, com).cast("int").alias("commodity_pos"),
            F.when(~price_lost, price).cast("int").alias("price_pos"),
            change.cast("int").alias("change_pos"),
        )

    return let(F.struct(com.alias("c"), price.alias("p"), change.alias("x")), resolve)


def missing_roles(roles: Column, which: list[str]) -> Column:
    """Names of the roles in ``which`` that have no position, in that order."""
    return F.filter(
        F.array(*[F.when(roles[f"{r}_pos"].isNull(), F.lit(r)) for r in which]),
        lambda x: x.isNotNull(),
    )
