"""A Merkle tree over the rows of a dataset, to check any of them against one digest.

While a parent's digest is worked out, the hash state before each of its children
is copied and retained.  A changed row is then folded up to the root by resuming
those states with the replacement and the siblings to its right, never with what
stands to its left.  Spark deals the tree to tasks in blocks of a few levels, so a
group of any size is spread over many tasks.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quotemill.llm.common import in_order, kept

#: Most nodes at the foot of one block.
BLOCK_NODES = 4096
PATH = pa.list_(pa.struct([("slot", pa.int32()), ("others", pa.list_(pa.string()))]))
PATH_SQL = "array<struct<slot:int,others:array<string>>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def depth(nodes: int, fanout: int) -> int:
    """Levels between a number of nodes and their root."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // fanout), levels + 1
    return levels


def resumable(others: list[str], slot: int) -> tuple:
    """(state before the slot, what follows the slot) of a parent whose other children are given."""
    return sha256("".join(others[:slot]).encode()), "".join(others[slot:]).encode()


def parents(nodes: list[str], fanout: int) -> tuple[list[str], list[tuple]]:
    """The next level, and for each node (state before it, what follows it, its place in its proof)."""
    above, steps = [], []
    for first in range(0, len(nodes), fanout):
        run, state = nodes[first : first + fanout], sha256()
        for slot, node in enumerate(run):
            rest = run[slot + 1 :]
            steps.append((state.copy(), "".join(rest).encode(), {"slot": slot, "others": run[:slot] + rest}))
            state.update(node.encode())
        above.append(state.hexdigest())
    return above, steps


def folded(node: str, steps: list[tuple]) -> str:
    """The root that results when a node is replaced."""
    for before, after, *_ in steps:
        state = before.copy()
        state.update(node.encode() + after)
        node = state.hexdigest()
    return node


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Rows with their place ``at`` within their tree, and the tree's number of rows ``n``."""
    placed = in_order(rows, tree, *order).withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33))
    # One row for each tree and partition; none is passed through a task whole.
    runs = placed.groupBy(tree, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = runs.select(
        F.col(tree), "_part", "_first",
        F.expr(f"sum(_rows) over (partition by {tree} order by _part) - _rows").alias("_before"),
        F.expr(f"sum(_rows) over (partition by {tree})").alias("n"),
    )
    return placed.join(before, [tree, "_part"]).withColumn("at", F.col("_row") - F.col("_first") + F.col("_before")).drop("_row", "_part", "_first", "_before")


def _proofs(nodes: DataFrame, fanout: int, crown) -> DataFrame:
    """(tree, at, id, node, subroot, root, path, folded) for nodes (tree, at, n, id, node, found).

    ``crown`` gives (tree, at, subroot, root, path) for the trees' own roots.
    """
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_NODES:
        levels += 1
    block = fanout**levels
    id_type = nodes.schema["id"].dataType
    arrow_id = to_arrow_type(id_type)

    def climb(rows: pa.Table):
        """Steps of all levels within a block, and the node at its top."""
        level, steps = rows["node"].to_pylist(), []
        n = rows["n"][0].as_py()
        for _ in range(levels if n > block else depth(n, fanout)):
            level, found = parents(level, fanout)
            steps.append(found)
        return level[0], steps

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        return pa.table({"tree": rows["tree"][:1], "at": [rows["at"][0].as_py() // block], "n": [-(-rows["n"][0].as_py() // block)], "node": [climb(rows)[0]]})

    def prove(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        above = above.to_pylist()[0]
        higher = [resumable(p["others"], p["slot"]) for p in above["path"]]
        paths, roots = [], []
        _, steps = climb(rows)
        for i, found in enumerate(rows["found"].to_pylist()):
            own = []
            for level in steps:
                own.append(level[i])
                i //= fanout
            paths.append([place for *_, place in own] + above["path"])
            roots.append(folded(found, own + higher))
        same = lambda name: pa.array([above[name]] * len(rows), pa.string())
        columns = [rows["tree"], rows["at"], rows["id"].cast(arrow_id), rows["node"], same("subroot"), same("root"), pa.array(paths, PATH), pa.array(roots, pa.string())]
        return pa.table(columns, names=["tree", "at", "id", "node", "subroot", "root", "path", "folded"])

    in_block = F.floor(F.col("at") / block).alias("block")
    tops = kept(nodes.select("tree", "at", "n", "node").groupBy("tree", in_block).applyInArrow(top, "tree string, at long, n long, node string"))
    if tops.where("n > 1").isEmpty():
        above = crown(tops)
    else:
        above = _proofs(tops.select("*", F.lit(None).cast("string").alias("id"), F.col("node").alias("found")), fanout, crown)
    return (
        nodes.groupBy("tree", in_block)
        .cogroup(above.select("tree", "at", "subroot", "root", "path").groupBy("tree", "at"))
        .applyInArrow(prove, f"tree string, at long, id {id_type.simpleString()}, node string, subroot string, root string, path {PATH_SQL}, folded string")
    )


def dataset_manifest(
    docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", found: dict[str, str] | None = None, fanout: int = 2
) -> DataFrame:
    """(id, leaf, subroot, root, path, folded) for every row.

    A leaf is the digest of the row's ``columns``.  The leaves of a group, in the order of
    their ids, have a tree of their own with the root ``subroot``; the groups' roots, in the
    order of the groups' names as bytes, have one with the root ``root``.  A parent is the
    digest of up to ``fanout`` nodes in a row, written as hexadecimal digits; a last node
    without neighbours has a parent as well, and a tree of one row is its leaf.

    ``path`` proves a row: for each level its slot and the digests of the others under its
    parent.  ``found`` names, for some of ``columns``, the columns that hold the values found
    in a copy of the dataset; ``folded`` is the root to which the row with those values leads,
    and equals ``root`` exactly if the row is unchanged.

    Null ids and the null group come first.  Rows with equal ids are ordered by their leaves,
    and equal rows have leaves of their own.  An empty table gives no rows.
    """
    found = found or {}
    leaf = row_digest([F.col(c) for c in columns])
    same = F.lit(True)
    for own, other in found.items():
        same = same & F.col(own).eqNullSafe(F.col(other))
    group = F.col(group_col).cast("string")
    leaves = docs.select(
        # An equals sign keeps the null group apart from the one with an empty name, and first.
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"),
        leaf.alias("node"),
        F.when(~same, row_digest([F.col(found.get(c, c)) for c in columns])).alias("changed"),
        F.monotonically_increasing_id().alias("copy"),
    )
    leaves = kept(numbered(leaves, "tree", "id", "node", "copy").withColumn("found", F.coalesce("changed", "node")).drop("changed", "copy"))

    def finished(roots: DataFrame) -> DataFrame:
        return roots.select("tree", "at", F.col("node").alias("subroot"), F.col("node").alias("root"), F.expr(f"cast(array() as {PATH_SQL})").alias("path"))

    def over_groups(roots: DataFrame) -> DataFrame:
        groups = kept(numbered(roots.select(F.lit("").alias("all"), F.col("tree").alias("id"), "node", F.col("node").alias("found")), "all", "id"))
        whole = _proofs(groups.withColumnRenamed("all", "tree"), fanout, finished).select(F.col("id").alias("tree"), "root", "path")
        return roots.select("tree", "at", F.col("node").alias("subroot")).join(whole, "tree")

    return _proofs(leaves, fanout, over_groups).select(F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "path", "folded")
