"""Connected components of a graph whose edges are a Spark table.

Each round runs two star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond"): every node hands its larger neighbours, then its
smaller ones, to the smallest node it sees.  Both are a grouped minimum, which
combines before the shuffle, and a join, so no task ever holds a node's whole
neighbourhood.  The number of rounds grows with the logarithm of the graph.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.common import kept


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another; component is its smallest node.

    Edges have no direction, may repeat, and loops and nulls are ignored.
    """
    now = kept(
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct()
    )
    mark = _mark(now)
    while mark[0]:
        # One loop per node lets a node count as its own neighbour.
        down = now.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        least = down.unionByName(now.select(F.col("lo").alias("node"), F.col("lo").alias("least")).distinct())
        least = least.groupBy("node").agg(F.min("least").alias("least"))
        larger = now.join(least, F.col("lo") == F.col("node")).select("hi", F.col("least").alias("lo")).distinct()
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        rest = larger.join(smallest, "hi").where(F.col("lo") != F.col("least"))
        new = kept(
            rest.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
            .unionByName(smallest.select("hi", F.col("least").alias("lo")))
            .distinct()
        )
        before, mark = mark, _mark(new)
        now = new
        if mark == before:
            break
    roots = now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def spanning_stars(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, roots) that connect whatever a matrix of links between two lists connects.

    Rows count from 0 and columns go on after them.  There are never more pairs
    than nodes, however many links a group of copies has.
    """
    first_column = near.shape[0]
    rows, cols = np.nonzero(near.any(axis=1))[0], np.nonzero(near.any(axis=0))[0]
    near, none = near[np.ix_(rows, cols)], np.iinfo(np.int64).max
    a, b = rows, np.full(len(cols), none)
    while near.size:
        low_b = np.where(near, a[:, None], none).min(axis=0)
        low_a = np.where(near, low_b[None, :], none).min(axis=1)
        if (low_a == a).all() and (low_b == b).all():
            break
        a, b = low_a, low_b
    return np.concatenate([rows, cols + first_column]), np.concatenate([a, b])


def edge_batch(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    """Edges (a, b) as an Arrow batch, without loops."""
    a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (a, b))
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])
