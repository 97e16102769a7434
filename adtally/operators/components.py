"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (SoCC 2014). For n nodes it takes about log n iterations,
or O(log^2 n) in the worst case, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from adtally.operators.joins import null_safe_join
from adtally.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_edges = materialize(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return (
        null_safe_join(edges, min_neighbours, ["root"], "left")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    larger_endpoint = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        null_safe_join(edges, min_neighbours, ["node"])
        .select(larger_endpoint.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf (a single edge, outgoing) or a root (only incoming edges)."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("downwards", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("downwards").alias("downwards"), count("*").alias("links")
    )
    return degrees.filter((col("downwards") == 1) & (col("links") > 1)).isEmpty()
