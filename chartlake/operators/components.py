"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the path length, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import iterate_until_converged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    The first two columns of `edges` are the endpoints. Roots and isolated nodes get no row of their own.
    """
    endpoint_cols = edges.columns[:2]
    directed_df = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    deduplicated_df = directed_df.where(F.col("node") != F.col("root")).distinct()
    return iterate_until_converged(
        deduplicated_df, lambda df: _small_star(_large_star(df)), until=_has_converged
    )


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    joined_df = lookup_join(
        edges, _min_neighbour(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, _min_neighbour(edges), "node", "inner")
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("is_root").alias("only_root")
    )
    return degrees_df.where((F.col("only_root") == 0) & (F.col("degree") > 1)).isEmpty()
