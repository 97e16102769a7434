"""Split arbitrarily large groups into task-sized tiles for pairwise comparison, and label the resulting components.

A tile is a pair of blocks. Its rows are compared within a single task, so row pairs are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from adtally.operators.joins import null_safe_join

BLOCK_COLUMNS = ("host_block", "guest_block")


def build_bipartite_tiles(
    df: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Replicate each ``node`` so that every guest-host pair within a group shares exactly one tile.

    Rows with ``is_guest`` set are guests and the rest are hosts. Each block has a total ``weight`` of about
    ``capacity``. Groups with no guests or no hosts produce no tiles.
    """
    is_guest = col("is_guest")
    block_counts = df.groupBy(group_col).agg(
        ceil(F.sum(when(~is_guest, weight)) / capacity).alias("host_blocks"),
        ceil(F.sum(when(is_guest, weight)) / capacity).alias("guest_blocks"),
    )

    def select_by_side(guest_value: Column, host_value: Column) -> Column:
        return when(is_guest, guest_value).otherwise(host_value)

    own_block = pmod(
        xxhash64("node"), select_by_side(col("guest_blocks"), col("host_blocks"))
    )
    other_blocks = sequence(
        lit(0), select_by_side(col("host_blocks"), col("guest_blocks")) - 1
    )
    return (
        null_safe_join(df, block_counts.dropna(), [group_col])
        .withColumn("other", explode(other_blocks))
        .withColumns(
            {
                "host_block": select_by_side(col("other"), own_block),
                "guest_block": select_by_side(own_block, col("other")),
            }
        )
        .select(*df.columns, *BLOCK_COLUMNS)
    )


def build_self_join_tiles(
    df: DataFrame, group_cols: Sequence[str], capacity: int
) -> DataFrame:
    """Replicate each ``node`` so that every pair within a group is compared exactly once.

    Nodes in the same block are compared in that block's diagonal tile, and other pairs as host and guest. Nodes with
    the same positive ``clique`` are not compared: each clique has its own blocks, and tiles among them are skipped.
    """
    window = Window.partitionBy(*group_cols)
    num_blocks = col("blocks")
    cliques = df.groupBy(*group_cols, "clique").agg(
        ceil(count("*") / capacity).alias("blocks")
    )
    cliques = cliques.withColumns(
        {
            "end": F.sum(num_blocks).over(window.orderBy("clique")),
            "all": F.sum(num_blocks).over(window),
        }
    )
    num_replicas = col("all") - when(col("clique") > 0, num_blocks).otherwise(0)
    own_block = col("end") - 1 - pmod(xxhash64("node"), num_blocks)
    other_block = (col("end") + col("step")) % col("all")
    return (
        null_safe_join(df, cliques.filter(num_replicas > 0), [*group_cols, "clique"])
        .withColumn("step", explode(sequence(lit(0), num_replicas - 1)))
        .withColumns(
            {
                "host_block": least(own_block, other_block),
                "guest_block": greatest(own_block, other_block),
            }
        )
        .withColumn("is_guest", own_block > other_block)
        .select(*df.columns, *BLOCK_COLUMNS, "is_guest")
    )


def with_root(nodes: DataFrame, roots: DataFrame, node_col: str = "node") -> DataFrame:
    """Set ``root`` by looking up ``node_col`` in the ``connected_components`` output, defaulting to the node itself."""
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("found"))
    return (
        nodes.join(root_lookup, node_col, "left")
        .withColumn("root", coalesce("found", node_col))
        .drop("found")
    )


def with_component_id(nodes: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` among nodes with the same ``root``."""
    return null_safe_join(
        nodes,
        nodes.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
