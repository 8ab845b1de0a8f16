"""Connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from crosstide.operators.joins import join_lookup
from crosstide.scratch import checkpoint


def build_edges_by_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Connect nodes that share a key by linking each to the group's minimum node, avoiding all-pairs edges."""
    bounds_df = df.groupBy(*keys).agg(
        F.min(node_col).alias("root"), F.max(node_col).alias("_greatest")
    )
    roots_df = bounds_df.filter(col("root") < col("_greatest")).drop("_greatest")
    return _deduplicate_edges(
        join_lookup(df, roots_df, keys, "inner").select(
            col(node_col).alias("node"), "root"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, as ``root``. Roots get no row of their own.

    Each edge must point from a ``node`` to a smaller ``root``. The large-star and small-star steps alternate until
    the graph is a star forest, which takes a logarithmic number of iterations even on a long chain. See Kiveris et
    al., *Connected Components in MapReduce and Beyond*, 2014.
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    neighbors_df = _min_neighbors(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, neighbors_df, ["root"]).select(
        "node", coalesce("_least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    joined_df = join_lookup(edges, _min_neighbors(edges), ["node"], "inner")
    return _deduplicate_edges(
        joined_df.select(
            explode(array("node", "root")).alias("node"), col("_least").alias("root")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("node", "root")).alias("_side", "_end")
    )
    degrees_df = endpoints_df.groupBy("_end").agg(
        count("*").alias("_degree"), F.min("_side").alias("_side")
    )
    return degrees_df.filter((col("_degree") > 1) & (col("_side") == 0)).isEmpty()


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("_least"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()
