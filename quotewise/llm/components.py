"""Connected components of an undirected graph whose edges are a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.session import shared_root


#: Has Spark delete the shuffle files of a query as soon as the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and go on from there.

    What was shuffled on the way isn't needed any more and makes room at once.
    """
    settings = df.sparkSession.conf
    shared_root(df.sparkSession)
    before = settings.get(CLEANUP, "false")
    settings.set(CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # the setting holds for queries planned after it
    finally:
        settings.set(CLEANUP, before)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each vertex that has an edge.

    `edges` has two bigint columns, `a` and `b`; direction, repeats and loops
    don't matter, rows with a null are left out, and no edges give no rows.
    Returns `id` and `component`.

    Each round points every vertex at its smallest neighbour and contracts the
    edges along those pointers.  A connected graph stays connected and keeps
    its smallest vertex, so the edges run out after a number of rounds that
    grows with the logarithm of the longest chain.  Minima are combined before
    the shuffle, so a vertex with very many edges is no hot key.
    """
    edges = saved(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .filter("a < b").distinct())
    members = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("id", "other")
        smaller = both.groupBy("id").agg(F.min("other").alias("other")).select("id", F.least("id", "other").alias("to"))
        smaller = saved(smaller)
        # One more hop along the pointers shortens chains faster.
        hop = smaller.select(F.col("id").alias("to"), F.col("to").alias("next"))
        smaller = saved(smaller.join(hop, "to").select("id", F.col("next").alias("to")))
        edges = saved(edges.join(smaller.toDF("a", "x"), "a").join(smaller.toDF("b", "y"), "b")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                      .filter("a < b").distinct())
        if members is None:
            members = smaller.toDF("id", "component")
        else:
            members = saved(members.join(smaller.toDF("component", "to"), "component", "left")
                            .select("id", F.coalesce("to", "component").alias("component")))
    return members if members is not None else edges.toDF("id", "component")


def roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def merge_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of each linked pair; the smallest position is the root."""
    while len(a):
        x, y = parent[a], parent[b]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        parent = roots(parent)
        apart = parent[a] != parent[b]
        a, b = a[apart], b[apart]
    return parent
