"""Near-duplicate vectors by NN-descent.

1. Every vector starts with the nearest ones of a few small groups: one dealt at random,
   and others that share signs of random projections.
2. In each round every vector introduces its neighbours, and those that name it, to
   each other: a neighbour of a neighbour is likely a neighbour.  Vectors around which
   nothing changed are left out, and only vectors that improve a list are handed on.
3. Links over the threshold join vectors into groups: each vector takes the smallest group
   it is linked to.  A list filled by links is saturated, and is enlarged by the nearest
   vectors of other groups, some of them met at random, so that groups of near copies go on
   looking for links to each other.
4. Once hardly any new links turn up, all links seen give the components, and a sample of
   vectors compared with all others audits which share of the links stands inside them.
   While it is too low, all lists get twice as long and more rounds follow; an error is
   raised if it stays so.
5. Each component is compared with itself in tiles of bounded size to count the links.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotemill.llm.common import kept
from quotemill.llm.components import components

MIN_COSINE = 0.93
NEIGHBOURS = 10
START_TABLES, START_ROWS = 2, 128
LEAST_RECALL, MOST_ROUNDS = 0.98, 16
#: Lists have settled when a round adds less than this share to their links.
SETTLED = 0.002
#: What a list offers no place to, and what fits into any list: cosines lie between them.
CLOSED, OPEN = 3.0, -2.0
#: Vectors that the audit compares with all others: of those in a component, and of those still alone.
AUDIT_JOINED, AUDIT_ALONE = 300, 1500
TILE_ROWS = 1024
log = logging.getLogger(__name__)


def matrix(rows: pa.ListArray) -> np.ndarray:
    """Vectors as a matrix with rows of length one."""
    m = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _batch(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0), *columns[f.name]]).astype(f.type.to_pandas_dtype()), f.type) for f in schema], schema=schema)


EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("cosine", pa.float64()), ("group", pa.int64())])
EDGES_DDL = "a long, b long, cosine double, group long"
#: What a vector brings along when it meets others: its group, the cosines that earn a place in its list
#: (``low``; ``low_elsewhere`` for vectors of other groups), and whether it is new to those it meets.
MEMBER = ["id", "vector", "group", "low", "low_elsewhere", "fresh"]


def nearest_within(count: int):
    """The nearest others of every vector of a group that earn a place in its list, from lists of MEMBER columns."""

    def run(batches):
        for batch in batches:
            out = {name: [] for name in EDGES.names}

            def take(near, rows, ids, groups):
                n = min(count, len(ids) - 1)
                best = np.argpartition(-near, n - 1, axis=1)[:, :n] if n < len(ids) - 1 else np.argsort(-near, axis=1)[:, :n]
                cosine = np.take_along_axis(near, best, 1)
                real = cosine > OPEN
                out["a"].append(np.repeat(rows, n)[real.ravel()])
                out["b"].append(ids[best][real])
                out["cosine"].append(cosine[real])
                out["group"].append(groups[best][real])

            for k in range(batch.num_rows):
                ids, groups, low, low_elsewhere = (batch.column(c)[k].values.to_numpy() for c in (0, 2, 3, 4))
                if len(ids) < 2:
                    continue
                m, fresh = matrix(batch.column(1)[k].values), batch.column(5)[k].values.to_numpy(zero_copy_only=False)
                for at in range(0, len(ids), TILE_ROWS):
                    part = slice(at, at + TILE_ROWS)
                    near = m[part] @ m.T
                    near[~(fresh[part, None] | fresh)] = OPEN  # they have met before
                    near[np.arange(len(near)), np.arange(at, at + len(near))] = OPEN
                    better = near > low[part, None]
                    if better.any():
                        take(np.where(better, near, OPEN), ids[part], ids, groups)
                    full = low_elsewhere[part] < CLOSED
                    if full.any():
                        other = (groups[part][full, None] != groups) & (near[full] > low_elsewhere[part][full, None])
                        take(np.where(other, near[full], OPEN), ids[part][full], ids, groups)
            yield _batch(out, EDGES)

    return run


def gathered(rows: DataFrame, *keys: str, seed: int, size: int) -> DataFrame:
    """Lists of the MEMBER columns of at most about ``size`` rows that are equal in ``keys``; fuller groups are cut up.

    Each group and seed deals its rows anew, so that rows kept apart once meet elsewhere,
    and the parts of a large group of near copies are linked through the members they share.
    """
    parts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("parts"))
    split = rows.join(parts, list(keys)).withColumn("part", F.pmod(F.xxhash64("id", *keys, F.lit(seed)), F.col("parts")))
    return listed(split, *keys, "part")


def listed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.collect_list(c).alias(c) for c in MEMBER)).select(*MEMBER)


def newcomers(vectors: DataFrame, *more: str) -> DataFrame:
    """Vectors with an empty list and a group of their own."""
    return vectors.select("id", "vector", F.col("id").alias("group"), F.lit(OPEN).alias("low"), F.lit(CLOSED).alias("low_elsewhere"), F.lit(True).alias("fresh"), *more)


def start_edges(vectors: DataFrame, size: int) -> DataFrame:
    """First neighbours: the nearest ones among vectors with equal label and equal signs of random projections.

    There are START_TABLES tables, each with as many projections as cut the label's
    vectors into groups of about START_ROWS.
    """
    signs = F.greatest(F.lit(0), F.floor(F.log2(F.count("*") / START_ROWS))).cast("int")
    labels = vectors.groupBy("label").agg(signs.alias("signs"))
    planes = np.random.default_rng(5).standard_normal((START_TABLES * 32, size))

    def buckets(batches):
        for batch in batches:
            bits = (matrix(batch.column(2)) @ planes.T > 0).reshape(batch.num_rows, START_TABLES, 32)
            used = np.arange(32) < batch.column(3).to_numpy()[:, None, None]
            codes = (bits * used * (1 << np.arange(32))).sum(axis=2) * START_TABLES + np.arange(START_TABLES)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * START_TABLES), pa.array(codes.ravel().astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], ["id", "label", "vector", "codes"])

    kind = vectors.schema
    coded = vectors.join(labels, "label").select("id", "label", "vector", "signs").mapInArrow(
        buckets, f"id long, label {kind['label'].dataType.simpleString()}, vector {kind['vector'].dataType.simpleString()}, codes array<long>"
    )
    rows = newcomers(coded.withColumn("code", F.explode("codes")), "label", "code")
    return gathered(rows, "label", "code", seed=5, size=START_ROWS).mapInArrow(nearest_within(NEIGHBOURS), EDGES_DDL)


def chance_edges(members: DataFrame, count: int, seed: int) -> DataFrame:
    """The nearest ones within groups of about START_ROWS dealt at random among vectors of equal label."""
    return gathered(members.withColumn("fresh", F.lit(True)), "label", seed=seed, size=START_ROWS).mapInArrow(nearest_within(count), EDGES_DDL)


def best_lists(edges: DataFrame, lists: DataFrame, count: int, least: float) -> DataFrame:
    """Each vector's list after it has seen new edges: its ``count`` nearest, and its group.

    A list that these fill with links also gets the ``count`` nearest of other groups.
    ``was`` is the group before, and ``linked`` holds the groups to which links have been seen.
    """
    groups = lists.select(F.col("id").alias("b"), "group")
    old = lists.select(F.col("id").alias("a"), F.inline("near")).drop("fresh").join(groups, "b")
    own = lists.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(CLOSED).alias("cosine"), "group")
    seen = old.unionByName(own).withColumn("fresh", F.lit(False)).unionByName(edges.withColumn("fresh", F.lit(True)))
    once = seen.repartition("a").groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.min("group").alias("group"), F.min("fresh").alias("fresh"))
    other, link = F.col("a") != F.col("b"), F.col("cosine") >= least
    found = once.groupBy(F.col("a").alias("id")).agg(
        F.max(F.when(~other, F.col("group"))).alias("was"),
        F.min(F.when(link, F.col("group"))).alias("group"),
        F.collect_set(F.when(other & link, F.col("group"))).alias("linked"),
        F.array_sort(F.collect_list(F.when(other, F.struct((-F.col("cosine")).alias("far"), "b", "cosine", "group", "fresh")))).alias("all"),
    )
    last = lambda places: F.coalesce(F.get(places, F.lit(count - 1))["cosine"], F.lit(OPEN))
    found = found.withColumns({"nearest": F.slice("all", 1, count), "low": last(F.col("all"))})
    elsewhere = F.when(F.col("low") >= least, F.slice(F.filter("all", lambda n: n["group"] != F.col("group")), 1, count)).otherwise(F.slice("all", 1, 0))
    found = found.withColumn("elsewhere", elsewhere)
    near = F.transform(F.array_union("nearest", "elsewhere"), lambda n: F.struct(n["b"].alias("b"), n["cosine"].alias("cosine"), n["fresh"].alias("fresh")))
    low_elsewhere = F.when(F.col("low") >= least, last(F.col("elsewhere"))).otherwise(F.lit(CLOSED))
    return found.select("id", "was", "group", F.array_remove("linked", F.col("was")).alias("linked"), near.alias("near"), "low", low_elsewhere.alias("low_elsewhere"))


def introduce(lists: DataFrame, members: DataFrame, count: int, seed: int) -> DataFrame:
    """New edges between vectors that are neighbours of the same one, in either direction."""
    ends = lists.select("id", F.inline("near"))
    named = ends.select(F.col("id").alias("host"), F.col("b").alias("id"), "fresh")
    naming = ends.select(F.col("b").alias("host"), "id", "fresh")
    own = lists.select(F.col("id").alias("host"), "id", F.lit(False).alias("fresh"))
    around = named.unionByName(naming).unionByName(own).repartition("host").groupBy("host", "id").agg(F.max("fresh").alias("fresh"))
    host = Window.partitionBy("host")
    parts = F.ceil(F.count("*").over(host) / TILE_ROWS)
    around = around.select("host", "id", "fresh", F.max("fresh").over(host).alias("changed"), F.pmod(F.xxhash64("id", "host", F.lit(seed)), parts).alias("part"))
    return listed(around.where("changed").join(members, "id"), "host", "part").mapInArrow(nearest_within(count), EDGES_DDL)


def count_links(found: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """(id, links) by comparing every component with itself, tile by tile; ``links`` counts equal vectors' rows too."""
    rows = vectors.join(found.select(F.col("node").alias("id"), "component"), "id")
    parts = rows.groupBy("component").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = kept(
        rows.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).groupBy("component", "parts", "part")
        .agg(F.collect_list("id").alias("ids"), F.collect_list("vector").alias("vectors"), F.collect_list("copies").alias("copies"))
    )
    other = tiles.select("component", F.col("part").alias("part2"), F.col("ids").alias("ids2"), F.col("vectors").alias("vectors2"), F.col("copies").alias("copies2"))
    schema = pa.schema([("id", pa.int64()), ("links", pa.int64())])

    def compare(batches):
        for batch in batches:
            out = {"id": [], "links": []}
            for k in range(batch.num_rows):
                ids, ids2, copies2 = (batch.column(i)[k].values.to_numpy() for i in (0, 2, 4))
                near = (matrix(batch.column(1)[k].values) @ matrix(batch.column(3)[k].values).T >= least) & (ids[:, None] != ids2)
                out["id"].append(ids)
                out["links"].append(near @ copies2)
            yield _batch(out, schema)

    # Each pair of tiles has a key of its own, so that a large component is spread over many tasks.
    wanted = tiles.select("component", "ids", "vectors", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part2"))
    pairs = wanted.join(other, ["component", "part2"]).select("ids", "vectors", "ids2", "vectors2", "copies2")
    return pairs.mapInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def audit(vectors: DataFrame, found: DataFrame, least: float, seed: int = 0) -> float:
    """Estimated share of links whose ends are in one component, as the mean over all vectors that have links; 1 if none has any."""
    named = kept(vectors.join(found, F.col("id") == F.col("node"), "left").select("id", "label", "vector", "component"))
    joined, alone = named.agg(F.count("component"), F.count("*") - F.count("component")).first()
    pick = lambda rows, n: rows.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(n)
    sample = pick(named.where("component is not null"), AUDIT_JOINED).unionByName(pick(named.where("component is null"), AUDIT_ALONE)).collect()
    if not sample:
        return 1.0
    m = np.array([r["vector"] for r in sample], np.float64)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    ids, own = np.array([r["id"] for r in sample]), np.array([r["component"] is not None for r in sample])
    groups = np.array([r["component"] if r["component"] is not None else r["id"] for r in sample])
    codes = {label: i for i, label in enumerate({r["label"] for r in sample})}
    labels = np.array([codes[r["label"]] for r in sample])

    def search(batches):
        links, inside = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(at, TILE_ROWS)
                other = part.column(0).to_numpy()
                near = (m @ matrix(part.column(2)).T >= least) & (ids[:, None] != other)
                near &= labels[:, None] == np.array([codes.get(x, -1) for x in part.column(1).to_pylist()])
                links += near.sum(axis=1)
                inside += (near & (groups[:, None] == part.column(3).fill_null(-1).to_numpy()) & part.column(3).is_valid().to_numpy(zero_copy_only=False)).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ids))), pa.array(links), pa.array(inside)], ["n", "links", "inside"])

    sums = named.mapInArrow(search, "n long, links long, inside long").groupBy("n").agg(F.sum("links").alias("links"), F.sum("inside").alias("inside")).orderBy("n").collect()
    links, inside = (np.array([r[c] for r in sums]) for c in ("links", "inside"))
    # Vectors that are alone have lost every link they should have.
    lost = alone * (links[~own] > 0).mean() if alone else 0.0
    linked = own & (links > 0)
    share = (inside[linked] / links[linked]).mean() if linked.any() else 1.0
    return float(joined * share / (joined + lost)) if joined + lost else 1.0


def vector_groups(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = MIN_COSINE) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Two vectors link if their labels are equal and not null and their cosine is
    ``least`` or more.  Vectors that are null, zero, or hold null or non-finite
    components link with nothing, and those of another length than most only with equal ones.  ``component_id`` is the
    smallest id reachable over links, and the row with that id is ``kept``.  Raises
    RuntimeError if an audit finds that too many links are missing.
    """
    # Single-precision components take half the room, and become double ones where cosines are computed.
    kind = "array<float>" if dict(table.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    # Equal vectors need no comparison: the smallest id stands for all of them.
    classes = kept(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sizes = classes.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    vectors = classes.where(F.size("vector") == sizes["n"])
    count, joins = NEIGHBOURS, []
    none = F.array().cast("array<struct<b:bigint,cosine:double,fresh:boolean>>")
    edges = start_edges(vectors, sizes["n"]).unionByName(chance_edges(newcomers(vectors, "label"), count, -1))
    lists = kept(best_lists(edges, vectors.select("id", F.col("id").alias("group"), none.alias("near")), count, least))
    for round_ in range(MOST_ROUNDS + 1):
        joins.append(lists.select(F.col("was").alias("a"), F.explode("linked").alias("b")))
        links = F.filter("near", lambda n: n["cosine"] >= least)
        held, new = lists.agg(F.coalesce(F.sum(F.size(links)), F.lit(0)), F.coalesce(F.sum(F.size(F.filter(links, lambda n: n["fresh"]))), F.lit(0))).first()
        log.info("round %d: lists of %d hold %d links, %d of them new", round_, count, held, new)
        if round_ and new <= held * SETTLED or round_ == MOST_ROUNDS:
            found = components(reduce(DataFrame.unionByName, joins))
            recall = audit(vectors, found, least, round_)
            log.info("round %d: recall of links %.3f", round_, recall)
            if recall >= LEAST_RECALL:
                break
            if round_ == MOST_ROUNDS:
                raise RuntimeError(f"only {recall:.1%} of the links between vectors were found after {MOST_ROUNDS} rounds")
            count *= 2
        members = vectors.select("id", "label", "vector").join(lists.select("id", "group", "low", "low_elsewhere"), "id")
        edges = introduce(lists, members, count, round_).unionByName(chance_edges(members, count, round_))
        lists = kept(best_lists(edges, lists, count, least))
    links = count_links(found, vectors, least)
    named = classes.join(found, F.col("id") == F.col("node"), "left").drop("node").join(links, "id", "left").select(
        "label", "vector", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    out = rows.join(named, ["label", "vector"], "left")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )
