"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in a component's size, regardless of its diameter, and no step adds edges.
High-degree nodes are safe: their neighbours are only aggregated, or joined with a broadcast or salted join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from tickwarden.operators.joins import lookup
from tickwarden.sources.scratch import IterationStore, materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its component."""
    src_col, dst_col = edges.columns
    links = edges.filter(col(src_col) != col(dst_col))
    iteration_store = IterationStore(edges.sparkSession)
    links = links.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    links = iteration_store.store(links.distinct())
    while not _is_star_forest(links):
        with scratch_scope():
            links = iteration_store.store(_small_star(materialize(_large_star(links))))
    return links.unionByName(links.select(col("root").alias("node"), "root").distinct())


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    adjacency = links.toDF("node", "neighbour").union(links.select("root", "node"))
    node_stats = adjacency.groupBy("node").agg(
        count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return node_stats.filter(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = materialize(
        links.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    joined = lookup(links, min_neighbours, ["root"], spread="node", how="left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        links.groupBy("node").agg(F.min("root").alias("least"))
    )
    neighbours = lookup(links, min_neighbours, ["node"], spread="root").filter(
        col("root") != col("least")
    )
    return (
        min_neighbours.union(neighbours.select("root", "least"))
        .toDF("node", "root")
        .distinct()
    )
