"""HTML tables of captured pages, as Spark columns.

``parse_pages`` runs the standard-library parser once per page inside
``mapInArrow`` and attaches every table of the page as one array column, so
that selection, header reconciliation and validation can run as
higher-order functions on the same row without any shuffle.  Table-level
frames are plain explodes of that column.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemill.functions import html_tables as _html
from quotemill.functions.text import contains_any

# Watchlist used where the rules fix it rather than read it from a table:
# the seven agricultural commodity terms, lower-case.
DEFAULT_TERMS = ["corn", "wheat", "soybeans", "sugar", "coffee", "cocoa", "rice"]

# Heading substrings that mark an agricultural section.
AGRI_HEADING_MARKS = ["agricult", "soft"]

ROW_TYPE = T.StructType(
    [
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("markup", T.StringType()),
        T.StructField("sym", T.StringType()),
    ]
)
TABLE_TYPE = T.StructType(
    [
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("heading", T.StringType()),
        T.StructField("header_texts", T.ArrayType(T.StringType())),
        T.StructField("rows", T.ArrayType(ROW_TYPE)),
    ]
)
TABLES_TYPE = T.ArrayType(TABLE_TYPE)

# Pages parsed per Arrow batch; bounds worker memory for large pages.
PARSE_CHUNK_ROWS = 256

_registered = False


def _ship_parser_by_value() -> None:
    """Send the parser module to Python workers inside the pickled function.

    The module only needs the standard library, so workers can run it even
    where this package is not installed.
    """
    global _registered
    if _registered:
        return
    cloudpickle.register_pickle_by_value(_html)
    _registered = True


def dealt(pages: DataFrame) -> DataFrame:
    """The pages in as many partitions as the setting ``spark.quotemill.parse.partitions`` asks for, if it is set.

    Without it they are parsed where they are read, and no page body is moved.  Set it for
    small inputs whose few splits would leave most cores idle.
    """
    partitions = int(pages.sparkSession.conf.get("spark.quotemill.parse.partitions", "0"))
    return pages.repartition(partitions) if partitions else pages


def parse_pages(pages: DataFrame, keep_html: bool = False) -> DataFrame:
    """Add ``tables`` (every table of the page) and ``blank`` (html null or empty after stripping).

    ``html`` is dropped unless ``keep_html`` is set, so nothing downstream
    carries page bodies through a shuffle.
    """
    _ship_parser_by_value()
    pages = dealt(pages)
    blank = pages.withColumn("blank", F.coalesce(~F.col("html").rlike(r"[^\s\p{Z}]"), F.lit(True)))
    in_names = blank.columns
    out_fields = [f for f in blank.schema.fields if keep_html or f.name != "html"]
    out_schema = T.StructType(out_fields + [T.StructField("tables", TABLES_TYPE)])
    keep = [f.name for f in out_fields]
    keep_idx = [in_names.index(n) for n in keep]
    html_idx = in_names.index("html")
    chunk = PARSE_CHUNK_ROWS
    parser = _html

    def run(batches):
        return parser.parse_batches(batches, html_idx, keep_idx, keep, chunk)

    return blank.mapInArrow(run, out_schema)


def heading_flag(heading: Column) -> Column:
    return contains_any(heading, AGRI_HEADING_MARKS)


def term_array(terms: list[str] | Column) -> Column:
    """Watch terms as an array column; given as a column, they may differ from row to row."""
    if isinstance(terms, Column):
        return terms
    return F.array(*[F.lit(x) for x in terms]) if terms else F.array().cast("array<string>")


def term_score(rows: Column, terms: list[str] | Column) -> Column:
    """Number of (row, term) pairs whose term occurs in the row's lower-cased markup."""
    t = term_array(terms)
    return F.aggregate(
        rows,
        F.lit(0).cast("long"),
        lambda acc, r: acc + F.size(F.filter(t, lambda x: r["markup"].contains(x))).cast("long"),
    )


def explode_tables(parsed: DataFrame, *keys: str) -> DataFrame:
    """One row per table: keys plus the table struct's fields."""
    keys = keys or ("page_id",)
    return parsed.select(*keys, F.explode("tables").alias("t")).select(*keys, "t.*")


def data_rows(rows: Column) -> Column:
    """Cells of every row but the first that has at least one ``td``."""
    return F.transform(data_rows_with_sym(rows), lambda r: r["cells"])


def data_rows_with_sym(rows: Column) -> Column:
    return F.filter(rows, lambda r, i: (i > 0) & (F.size(r["cells"]) > 0))
