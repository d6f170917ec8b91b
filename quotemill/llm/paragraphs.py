"""Passages that repeat across documents, by MinHash banding of paragraphs.

1. Texts are cut into paragraphs: at line breaks, and at the ends of sentences, so that
   a passage copied into the middle of another text is cut in the same places.
2. Equal paragraphs are grouped.  The different ones get MinHash signatures over word
   shingles; paragraphs that agree in a whole band of their signatures collide.
3. Colliding paragraphs are verified by the exact Jaccard similarity of their shingles,
   and the components of what is left are the clusters.
4. A cluster's paragraphs stay in the first document that has one and are repeated in all
   others.  Runs of repeated paragraphs are removed once they are long enough to be a
   passage and not a common phrase.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quotemill.llm.common import kept, text_bytes
from quotemill.llm.components import components, edge_batch, spanning_stars

SHINGLE_WORDS = 5
MIN_JACCARD = 0.8
#: Two paragraphs at the least similarity share a band with a chance of 1 - (1 - 0.8^2)^3 = 95 %, at 0.9 of 99 %.
BANDS, BAND_ROWS = 3, 2
#: Shorter paragraphs reach the least similarity only when they are equal.
BANDED_WORDS = 8
#: A sentence under this length stays with the one after it.
LEAST_WORDS = 5
#: Repeated paragraphs next to each other are removed from this many words on.
PASSAGE_WORDS = 18
TILE_ROWS = 512
CHUNK_BYTES = 500_000
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
STOP = np.isin(np.arange(256), list(b".!?"))
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone


@dataclass
class Paragraphs:
    """Paragraphs of a chunk of texts as arrays; ``first`` and ``last`` are positions in the list of words."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    shingles: np.ndarray  # by the word they begin at; 0 where a shingle would leave its paragraph


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def cut(texts: list[bytes]) -> Paragraphs:
    """Cut texts into paragraphs and hash these and their shingles, all by whole-array steps.

    Whether a sentence ends a paragraph depends on that sentence alone, so equal
    passages are cut alike.  Letter case (A-Z) and the kind of white space do not count.
    """
    joined = np.frombuffer(b"\n".join([*(t.lower() for t in texts), b""]), np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    space = SPACE[joined]
    edge = np.diff(np.concatenate([[True], space]).astype(np.int8))
    starts, ends = np.nonzero(edge == -1)[0], np.nonzero(edge == 1)[0]
    n = len(starts)
    if not n:
        none = np.empty(0, np.int64)
        return Paragraphs(none, none, none, none, none, none, np.empty(0, np.uint64))
    lines = np.cumsum(joined == 10)
    broken = np.append(lines[starts[1:]] > lines[ends[:-1] - 1], True)
    stops = np.nonzero(broken | STOP[joined[ends - 1]])[0]
    closes = stops[broken[stops] | (np.diff(stops, prepend=-1) >= LEAST_WORDS)]
    # A polynomial over the letters gives the hash of any stretch of words by one subtraction.
    letter = ~space
    rank = np.cumsum(letter) - 1
    value = joined.astype(np.uint64) + np.uint64(1)
    value[starts] += np.uint64(256)
    total = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(np.where(letter, value * _powers(int(rank[-1]) + 1, BASE)[rank], np.uint64(0)), out=total[1:])
    undo = _powers(int(rank[-1]) + 1, pow(BASE, -1, 2**64))[rank[starts]]
    stretch = lambda i, j: _mixed((total[ends[j]] - total[starts[i]]) * undo[i])
    first = np.concatenate([[0], closes[:-1] + 1])
    owner = np.repeat(np.arange(len(closes)), closes - first + 1)
    shingles = np.zeros(n, np.uint64)
    at = np.nonzero(owner[: max(0, n - SHINGLE_WORDS + 1)] == owner[SHINGLE_WORDS - 1 :])[0]
    shingles[at] = stretch(at, at + SHINGLE_WORDS - 1)
    text = np.searchsorted(begins, starts[first], "right") - 1
    key = stretch(first, closes).view(np.int64)
    return Paragraphs(text, starts[first] - begins[text], ends[closes] - begins[text], first, closes, key, shingles)


def band_keys(p: Paragraphs) -> np.ndarray:
    """MinHash band keys (paragraph, band)."""
    out = np.zeros((len(p.key), BANDS), np.uint64)
    factors = np.random.default_rng(17).integers(0, 2**62, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for i, factor in enumerate(factors):
        hashed = np.where(p.shingles == 0, np.uint64(2**64 - 1), _mixed(p.shingles * factor))
        b = i // BAND_ROWS
        out[:, b] = _mixed(out[:, b] * np.uint64(31) + np.minimum.reduceat(hashed, p.first) + np.uint64(b))
    return out.view(np.int64)


def _chunks(batches):
    """(ids, texts) of rows of about CHUNK_BYTES together."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, t in enumerate(batch.column(1)):
            texts.append(t.as_py())
            size += len(texts[-1])
            if size >= CHUNK_BYTES or i == batch.num_rows - 1:
                yield batch.column(0).slice(start, len(texts)), texts
                start, size, texts = i + 1, 0, []


def _hashed(batches):
    for ids, texts in _chunks(batches):
        p = cut(texts)
        bands = band_keys(p) if len(p.key) else np.empty((0, BANDS), np.int64)
        few = p.last - p.first + 1 < BANDED_WORDS
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(p.text)), pa.array(p.key), *(pa.array(b, mask=few) for b in bands.T)], ["id", "key", *(f"band{i}" for i in range(BANDS))]
        )


def _colliding(batches):
    """Of rows (bucket, key, first, repeated) sorted by bucket, those that share their bucket or are repeated."""
    held, shared = None, False
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        bucket = table.column(0).to_numpy()
        same = bucket[1:] == bucket[:-1]
        keep = np.append(same, False) | np.insert(same, 0, False) | table.column(3).to_numpy()
        keep[0] |= shared
        # The last row waits for the one after it.
        yield from table.slice(0, len(keep) - 1).filter(pa.array(keep[:-1])).to_batches()
        held, shared = table.slice(len(keep) - 1), keep[-1]
    if held is not None and shared:
        yield from held.to_batches()


def similar_keys(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Edges between the keys of colliding paragraphs with a Jaccard similarity of MIN_JACCARD or more.

    ``members`` has rows (bucket, key, first); the shingles come from the documents ``first``.
    """

    def sets(batches):
        for ids, texts in _chunks(batches):
            p = cut(texts)
            long = np.nonzero(p.last - p.first + 1 >= BANDED_WORDS)[0]
            spans = [np.unique(p.shingles[a : b - SHINGLE_WORDS + 2]) for a, b in zip(p.first[long], p.last[long])]
            ends = np.cumsum([0, *map(len, spans)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint64), *spans]).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(p.text[long])), pa.array(p.key[long]), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["id", "key", "shingles"])

    wanted = members.select(F.col("first").alias("id"), "key").distinct()
    found = docs.join(wanted.select("id").distinct(), "id", "left_semi").mapInArrow(sets, "id long, key long, shingles array<long>")
    found = found.join(wanted, ["id", "key"], "left_semi").dropDuplicates(["key"]).select("key", "shingles")
    parts = members.groupBy("bucket").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = kept(
        members.join(parts, "bucket").join(found, "key").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
        .groupBy("bucket", "part").agg(F.collect_list("key").alias("keys"), F.collect_list("shingles").alias("sets"))
    )
    other = tiles.select("bucket", F.col("part").alias("part2"), F.col("keys").alias("keys2"), F.col("sets").alias("sets2"))

    def verify(batches):
        for batch in batches:
            a, b = [], []
            for k in range(batch.num_rows):
                keys, keys2 = batch.column(0)[k].values.to_numpy(), batch.column(2)[k].values.to_numpy()
                near = jaccard(batch.column(1)[k].values, batch.column(3)[k].values) >= MIN_JACCARD
                nodes, roots = spanning_stars(near)
                both = np.concatenate([keys, keys2])
                a.append(both[nodes])
                b.append(both[roots])
            yield edge_batch(a, b)

    pairs = tiles.join(other, "bucket").where("part <= part2").select("keys", "sets", "keys2", "sets2")
    return pairs.mapInArrow(verify, "a long, b long")


def jaccard(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Exact similarity of every left set with every right one."""
    sizes = [x.value_lengths().to_numpy() for x in (left, right)]
    values, at = np.unique(np.concatenate([x.flatten().to_numpy() for x in (left, right)]), return_inverse=True)
    shared = np.zeros((len(left), len(right)), np.float32)
    rows = [np.repeat(np.arange(len(s)), s) for s in sizes]
    for low in range(0, len(values), 4096):  # bounds the matrices, whatever the number of shingles
        parts = []
        for row, places, size in ((rows[0], at[: len(rows[0])], len(left)), (rows[1], at[len(rows[0]) :], len(right))):
            inside = (places >= low) & (places < low + 4096)
            m = np.zeros((size, min(4096, len(values) - low)), np.float32)
            m[row[inside], places[inside] - low] = 1
            parts.append(m)
        shared += parts[0] @ parts[1].T
    return shared / np.maximum(1, sizes[0][:, None] + sizes[1][None, :] - shared)


def repeated_keys(docs: DataFrame) -> DataFrame:
    """(key, kept_id) of every paragraph that stands in several documents, itself or nearly so."""
    bands = [f"band{i}" for i in range(BANDS)]
    hashed = docs.mapInArrow(_hashed, "id long, key long, " + ", ".join(f"{b} long" for b in bands))
    different = hashed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), *(F.min(b).alias(b) for b in bands))
    buckets = F.array_compact(F.array(*bands, F.when(F.col("first") != F.col("last"), F.col("key"))))
    rows = different.select(F.explode(buckets).alias("bucket"), "key", "first", (F.col("first") != F.col("last")).alias("repeated"))
    rows = rows.withColumn("repeated", F.col("repeated") & (F.col("bucket") == F.col("key")))
    found = kept(rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_colliding, "bucket long, key long, first long, repeated boolean"))
    near = components(similar_keys(found.where("not repeated").select("bucket", "key", "first"), docs))
    firsts = found.groupBy("key").agg(F.min("first").alias("first"), F.max("repeated").alias("repeated"))
    joined = firsts.join(near, F.col("key") == F.col("node"), "left")
    clusters = joined.where("component is not null").groupBy("component").agg(F.min("first").alias("kept_id"))
    return joined.join(clusters, "component", "left").where("repeated or component is not null").select("key", F.coalesce("kept_id", "first").alias("kept_id"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = PASSAGE_WORDS) -> DataFrame:
    """(id, text_key, kept_id, start, end, words): a row for each passage to remove.

    Start and end count bytes of the UTF-8 text; ``kept_id`` is the document that
    keeps the passage's first paragraph.  Repeats inside one document stay, as do null
    and empty texts and rows without an id.  Rows with equal ids count as one document;
    ``text_key``, the xxhash64 of a text's bytes, says which of their texts is meant.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))

    def places(batches):
        for owners, rows in _chunks(batches):
            p = cut(rows)
            owner = owners.take(pa.array(p.text))
            columns = [p.start, p.end, p.last - p.first + 1]
            order = np.arange(len(p.key)) - np.searchsorted(p.text, p.text)
            yield pa.RecordBatch.from_arrays(
                [owner.field("id"), owner.field("text_key"), pa.array(p.key), *(pa.array(c.astype(np.int32)) for c in (order, *columns))],
                ["id", "text_key", "key", "pos", "start", "end", "words"],
            )

    owned = texts.select(F.struct("id", F.xxhash64("text").alias("text_key")).alias("owner"), "text")
    found = owned.mapInArrow(places, "id long, text_key long, key long, pos int, start int, end int, words int").join(repeated_keys(texts), "key").where("id != kept_id")
    runs = found.groupBy("id", "text_key").agg(F.array_sort(F.collect_set(F.struct("pos", "start", "end", "words", "kept_id"))).alias("rows"))

    @arrow_udf("array<struct<kept_id:long,start:int,end:int,words:int>>")
    def passages(lists: pa.Array) -> pa.Array:
        return pa.array([joined_runs(rows, least_words) for rows in lists.to_pylist()], pa.list_(pa.struct([("kept_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())])))

    return runs.select("id", "text_key", F.explode(passages("rows")).alias("p")).select(F.col("id").alias(id_col), "text_key", "p.*")


def joined_runs(rows: list[dict], least_words: int) -> list[dict]:
    """Runs of neighbouring paragraphs that hold at least ``least_words`` words together."""
    out: list[dict] = []
    last = None
    for r in rows:
        if last is not None and r["pos"] <= last + 1:
            out[-1]["end"] = max(r["end"], out[-1]["end"])
            out[-1]["words"] += r["words"]
        else:
            out.append({k: r[k] for k in ("kept_id", "start", "end", "words")})
        last = r["pos"]
    return [r for r in out if r["words"] >= least_words]


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the passages cut out of their texts; what is left keeps its line breaks."""
    spans = passages.groupBy(F.col(id_col).alias("_passages_of"), F.col("text_key").alias("_passages_in")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_passages"))

    @arrow_udf("string")
    def rest(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(texts.to_pylist(), lists.to_pylist()):
            at, parts = 0, []
            for c in cuts:
                parts.append(text[at : c["start"]])
                at = max(at, c["end"])
            out.append(b"".join([*parts, text[at:]]).decode("utf-8", "replace").strip())
        return pa.array(out, pa.string())

    of_text = (F.col(id_col).cast("long") == F.col("_passages_of")) & (F.xxhash64(text_bytes(text_col)) == F.col("_passages_in"))
    joined = docs.join(spans, of_text, "left")
    changed = F.when(F.col("_passages").isNull(), F.col(text_col)).otherwise(rest(text_bytes(text_col), F.coalesce("_passages", F.array().cast("array<struct<start:int,end:int>>"))))
    return joined.withColumn(text_col, changed).select(*docs.columns)
