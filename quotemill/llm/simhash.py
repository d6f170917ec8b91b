"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles.  Equal fingerprints are grouped first.  The different ones are dealt
into cells by the population counts of their four 16-bit quarters.  Two
fingerprints within the radius lie in cells whose counts differ by no more than
the radius in total, so all other pairs of cells are skipped unseen.  What is
left is compared as tiles of bounded size with exclusive-or and bit counts.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quotemill.llm.common import kept, text_bytes
from quotemill.llm.components import components, edge_batch, spanning_stars

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
TILE_ROWS = 1024


def fingerprint_of(text: bytes, words: int) -> int:
    """Majority bits of the hashes of ``words``-word shingles, repeats included, as a signed long."""
    w = text.lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not w:
        return 0
    rows = [b" ".join(w)] if len(w) <= words else map(b" ".join, zip(*(w[i:] for i in range(words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in rows), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column = "text", words: int = SHINGLE_WORDS) -> Column:
    @arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), words) for t in texts], pa.int64())

    return run(text_bytes(text))


def _offsets(radius: int) -> list[int]:
    """Differences between the cell numbers of cells that can hold a pair, each unordered pair of cells once."""
    steps = itertools.product(range(-radius, radius + 1), repeat=4)
    codes = (sum(d << 5 * i for i, d in enumerate(s)) for s in steps if sum(map(abs, s)) <= radius)
    return sorted(c for c in codes if c >= 0)


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) between ids that connect all fingerprints within ``radius`` bits.

    ``prints`` has one row (id, fingerprint) per different fingerprint.
    """
    quarter = lambda i: F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)))
    cell = sum((F.shiftleft(quarter(i), 5 * i) for i in range(1, 4)), quarter(0))
    celled = prints.select("id", "fingerprint", cell.cast("int").alias("cell"))
    # A full cell is cut into more tiles, never into larger ones.
    parts = celled.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = kept(
        celled.join(parts, "cell")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
        .groupBy("cell", "part")
        .agg(F.collect_list("id").alias("ids"), F.collect_list("fingerprint").alias("prints"))
    )
    offsets = F.array(*[F.lit(o) for o in _offsets(radius)])
    left = tiles.select(
        F.explode(F.transform(offsets, lambda o: F.col("cell") + o)).alias("cell"),
        F.col("cell").alias("own"), F.col("part").alias("left_part"),
        F.col("ids").alias("left_ids"), F.col("prints").alias("left_prints"),
    )
    pairs = left.join(tiles, "cell").where((F.col("own") != F.col("cell")) | (F.col("left_part") <= F.col("part")))

    def compare(batches):
        for batch in batches:
            a, b = [], []
            cols = [batch.column(i) for i in range(4)]
            for k in range(batch.num_rows):
                ids_l, fp_l, ids_r, fp_r = (c[k].values.to_numpy() for c in cols)
                ids = np.concatenate([ids_l, ids_r])
                nodes, roots = spanning_stars(np.bitwise_count((fp_l[:, None] ^ fp_r[None, :]).view(np.uint64)) <= radius)
                a.append(ids[nodes])
                b.append(ids[roots])
            yield edge_batch(a, b)

    return pairs.select("left_ids", "left_prints", "ids", "prints").mapInArrow(compare, "a long, b long")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits; texts without a word have all
    zeros and link like any other.  ``component_id`` is the smallest id reachable
    over links of at most ``radius`` differing bits.  A null text counts as
    empty; a null id joins a group but never names one.  An empty table gives an
    empty result, and repeated rows are returned as often as they come.
    """
    prints = kept(docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(text_col, words).alias("fingerprint")))
    classes = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
    found = components(fingerprint_links(classes, radius))
    named = classes.join(found, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
