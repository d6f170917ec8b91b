"""Raw capture files: what a crawler saw of each page, many captures to a file.

A capture is one line of JSON that describes the response, a line break, and the body
as it came.  Captures end with ``SEPARATOR``, so Spark cuts large files between captures
and reads the parts in parallel, and a body that broke off leaves its neighbours whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemill.sources.tables import PAGES_SCHEMA

#: Control characters and a fixed random number, which no page holds by chance.
SEPARATOR = "\x1e capture ends 6f0d8b1c52e94a7f93bd \x1e\n"
RESPONSE = T.StructType([*[f for f in PAGES_SCHEMA.fields if f.name != "html"], T.StructField("body_bytes", T.LongType())])
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def write_captures(captures: DataFrame, path: str) -> None:
    """Add capture files to a folder.

    ``captures`` has the columns of ``RESPONSE`` and ``body``, the bytes that arrived.
    ``body_bytes`` is the length that the server stated, null for a response without a body.
    """
    response = F.to_json(F.struct(*RESPONSE.names), JSON_OPTIONS)
    body = F.coalesce(F.col("body"), F.lit(b"")).cast("string")
    captures.select(F.concat(response, F.lit("\n"), body)).write.mode("append").option("lineSep", SEPARATOR).text(path)


def read_captures(reader, path: str) -> DataFrame:
    """Captures of a folder, as a table from ``spark.read`` or a stream from ``spark.readStream``.

    Columns: those of the page table, ``body_bytes`` and ``damaged``, which says whether the body
    is shorter than stated, or its description can't be read.  ``html`` is then null.
    """
    lines = reader.option("lineSep", SEPARATOR).text(path)
    response = F.substring_index("value", "\n", 1)
    body = F.expr("substring(cast(value as binary), octet_length(substring_index(value, '\\n', 1)) + 2)")
    found = lines.select(F.from_json(response, RESPONSE, JSON_OPTIONS).alias("response"), body.alias("body"))
    known = F.col("response.page_id").isNotNull() & F.col("response.url").isNotNull()
    damaged = ~known | F.coalesce(F.octet_length("body") < F.col("response.body_bytes"), F.lit(False))
    found = found.select("response.*", "body", damaged.alias("damaged"))
    html = F.when(~F.col("damaged") & F.col("body_bytes").isNotNull(), F.col("body").cast("string"))
    return found.select(*RESPONSE.names[:-1], html.alias("html"), "body_bytes", "damaged")
